"""Near-duplicates by min-max hashing of word shingles.

The shingles of a document are permuted many times, and of every permutation
both the least and the greatest value are kept. Two documents share either
with a chance of their similarity, so one permutation does the work of two.
Bands of these values that are equal make two documents candidates, whose
links are confirmed on their whole sets.

Documents with equal sets stand together from the start. A band that many
sets have, such as that of a text with thousands of variants, would pair all
of them; there they meet only the set with most copies. Where this leaves a
band with documents that are not connected, a prefix join over their whole
sets finds the links that may be missing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.keys import document_key
from arborist.llm.components import connected_components
from arborist.llm.similar import pairs_across, shingle_sets, verified, whole_sets
from arborist.llm.storage import stored
from arborist.llm.words import mix

#: Each permutation gives two values. At a similarity of 0.85, no equal band has a chance of 2e-9.
PERMUTATIONS, BANDS = 120, 40
#: Sets with a common band that are paired with each other; in longer lists they meet a leader first.
LIST = 24

_draws = np.random.default_rng(20_250_117).integers(0, 2**63, (2, PERMUTATIONS), np.uint64)
SHIFTS, FACTORS = _draws[0], _draws[1] * np.uint64(2) + np.uint64(1)


def signature_bands(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS keys per set of shingle hashes; no set may be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = np.concatenate(sets)
    values = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    for k, (shift, factor) in enumerate(zip(SHIFTS, FACTORS)):
        permuted = (shingles ^ shift) * factor
        values[k] = np.minimum.reduceat(permuted, starts)
        values[k + PERMUTATIONS] = np.maximum.reduceat(permuted, starts)
    # Band b has the values b, b + BANDS and so on, so it mixes least and greatest ones of several permutations.
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(sets), 1)
    for part in values.reshape(-1, BANDS, len(sets)):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + part)
    return keys.T


def set_signatures(docs: DataFrame, size: int) -> DataFrame:
    """Of every document: doc_id, key, n_shingles, a fingerprint of the whole set, and its bands."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets([(t or "").encode() for t in part["text"].to_pylist()], size)
            filled = [s for s in sets if len(s)]
            bands = signature_bands(filled).ravel() if filled else np.zeros(0, np.uint64)
            ends = np.cumsum([0, *(BANDS * (len(s) > 0) for s in sets)], dtype=np.int32)
            prints = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.record_batch(
                [
                    part["doc_id"],
                    part["key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints.view(np.int64)),
                    pa.ListArray.from_arrays(ends, bands.view(np.int64)),
                ],
                names=["doc_id", "key", "n_shingles", "fingerprint", "bands"],
            )

    return docs.select("doc_id", "key", "text").mapInArrow(
        sketch, "doc_id long, key long, n_shingles long, fingerprint long, bands array<long>"
    )


def candidate_pairs(bands: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar: (a, b, shared), a < b, `shared` being the bands that made them meet.

    `bands` has band, id, n_shingles, copies and length, the number of sets with the band.
    """
    short = bands.where(F.col("length") <= LIST)
    other = short.select("band", F.col("id").alias("b"), F.col("n_shingles").alias("b_size"))
    near = F.least("n_shingles", "b_size") * 100 >= F.greatest("n_shingles", "b_size") * percent
    pairs = short.join(other, "band").where((F.col("id") < F.col("b")) & near).select(F.col("id").alias("a"), "b")

    long = bands.where(F.col("length") > LIST)
    most = F.max_by(F.struct(F.col("id").alias("b"), F.col("n_shingles").alias("b_size")), F.struct("copies", "id"))
    leaders = long.groupBy("band").agg(most.alias("leader")).select("band", "leader.*")
    led = long.join(leaders, "band").where((F.col("id") != F.col("b")) & near)
    led = led.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
    return pairs.unionByName(led).groupBy("a", "b").agg(F.count("*").alias("shared"))


def with_component(ids: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component of each id; one that no link reaches is its own."""
    found = ids.join(components.withColumnRenamed("node", "id"), "id", "left")
    return found.withColumn("component", F.coalesce("component", "id"))


def confirmed_components(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Components (node, component) of the candidate pairs that are similar.

    Each set meets its likeliest partner first. Most others are then connected
    already and need no comparison.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    likely = both.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    likely = stored(likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "likely")
    first = stored(connected_components(verified(likely, texts, size, percent)), "components")
    rest = pairs.join(likely, ["a", "b"], "left_anti")
    for side in "ab":
        rest = with_component(rest.withColumnRenamed(side, "id"), first).withColumnsRenamed({"id": side, "component": f"{side}_in"})
    links = verified(rest.where("a_in <> b_in"), texts, size, percent)
    return stored(connected_components(links.unionByName(first.toDF("a", "b"))), "components")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """Components of near-duplicates, one document of each to keep: (doc_id, n_shingles, component_id, kept).

    Documents link when the sets of their `size`-word shingles, letters A-Z in
    lower case, have a Jaccard similarity of `percent` / 100, which should be
    0.8 or more. component_id is the smallest doc_id that links lead to. Texts with
    fewer words are one shingle; null and empty texts have none and link with
    nothing. Texts that share a doc_id are compared each. Repeated rows return
    a row each; those without a doc_id are kept and have no component. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", document_key().alias("key"), "text")
    sets = stored(set_signatures(docs, size), "signatures")
    same = ["n_shingles", "fingerprint"]
    members = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    members = stored(members.select(*same, "first.doc_id", F.col("first.key").alias("id"), "copies", "bands"), "members")

    bands = members.select("id", "n_shingles", "copies", F.explode("bands").alias("band"))
    lists = bands.groupBy("band").agg(F.count("*").alias("length")).where("length > 1")
    bands = stored(bands.join(lists, "band"), "bands")
    pairs = stored(candidate_pairs(bands, percent), "pairs")
    met = bands.select(F.col("id").alias("key")).distinct()
    texts = docs.join(met, "key").dropDuplicates(["key"]).select(F.col("key").alias("id"), "text")
    texts = stored(texts, "texts")
    components = confirmed_components(pairs, texts, size, percent)

    # In long lists not all have met. Those with several components are looked at again, by whole sets.
    long = with_component(bands.where(F.col("length") > LIST).select("band", "id"), components)
    split = long.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = long.join(split, "band", "left_semi").select("id", "component").distinct().join(texts, "id")
    across = stored(pairs_across(stored(whole_sets(left, size), "sets"), percent), "across")
    links = verified(across, texts, size, percent).unionByName(components.toDF("a", "b"))

    members = with_component(members.select(*same, "doc_id", "id"), connected_components(links))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = members.join(least, "component").select(*same, "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.join(found, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def documents_without_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicates' component, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
