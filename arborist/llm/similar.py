"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A prefix join: the shingles of every document are put in one global order,
and similar documents must share one among their first. Documents with equal
first shingles and equal size form a group, so that copies and slight variants
are looked up once; pairs of groups are filtered by size and by how much their
prefixes overlap, then expanded into their members and verified exactly.

The order is that of a 64-bit hash, in effect a random one. Of the first
PREFIX shingles of two documents' union, each lies in both with a chance of
their similarity, so at 0.75 no shared one has a chance of 0.25 ** 32, below
that of a hash collision.

A shingle in many groups would pair all of them. These groups meet only the
text with most copies, which joins a text to its many variants. What may still
be missing are links between documents that share frequent shingles alone and
lie in different components; a second prefix join finds them, with the whole
sets in order of frequency, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.components import connected_components
from arborist.llm.storage import stored
from arborist.llm.words import mix, split_words

PREFIX = 32
#: Fewest shared prefix shingles of similar documents; at 0.75, fewer have a chance of about 1e-9.
LEAST_SHARED = 8
#: Groups with a common shingle that are paired with each other; in larger lists they meet a leader first.
LIST = 24
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words([t.translate(LOWER) for t in texts])
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for k, count in enumerate(words.counts.tolist()):
        if count >= size:
            sets.append(np.unique(hashes[cuts[k] : cuts[k + 1]]))
        else:
            whole = words.hashes[words.first[k] : words.first[k + 1]]
            code = np.full(1, count, np.uint64)
            for word in whole:
                code = mix(code * np.uint64(0x9FB21C651E98DF25) + word)
            sets.append(code if count else whole)
    return sets


def set_prefixes(docs: DataFrame, size: int) -> DataFrame:
    """Of every document: doc_id, n_shingles, a fingerprint of the whole set, and its prefix."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets([(t or "").encode() for t in part["text"].to_pylist()], size)
            prints = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            prefixes = [s[:PREFIX].view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.record_batch(
                [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(prints.view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.concatenate(prefixes)),
                ],
                names=["doc_id", "n_shingles", "fingerprint", "prefix"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, fingerprint long, prefix array<long>"
    )


def group_tokens(groups: DataFrame) -> DataFrame:
    """The prefix shingles that several groups have: token, length (how many groups), id, n_shingles, copies."""
    tokens = groups.select("id", "n_shingles", "copies", F.explode("prefix").alias("token"))
    lists = tokens.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    return stored(tokens.join(lists, "token"), "tokens")


def group_pairs(groups: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that may hold similar documents: (a, b, shared), a < b.

    `groups` has id, n_shingles, prefix and copies.
    """
    short = tokens.where(F.col("length") <= LIST).select("token", "id", "n_shingles")
    other = short.select("token", F.col("id").alias("b"), F.col("n_shingles").alias("b_size"))
    near = (F.col("n_shingles") * 100 >= F.col("b_size") * percent) & (F.col("b_size") * 100 >= F.col("n_shingles") * percent)
    pairs = short.join(other, "token").where((F.col("id") < F.col("b")) & near).select(F.col("id").alias("a"), "b")

    # In long lists, groups meet the text with most copies, from which variants are made, in their own and
    # the next size classes. Variants meet it in many lists; what shares a passage with it does in few.
    long = tokens.where(F.col("length") > LIST).withColumn(
        "class", F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)))
    )
    leaders = long.groupBy("token", "class").agg(
        F.max_by(F.struct(F.col("id").alias("b"), F.col("n_shingles").alias("b_size")), F.struct("copies", -F.col("id"))).alias("leader")
    )
    leaders = leaders.select(
        "token", F.explode(F.array(F.col("class") - 1, F.col("class"), F.col("class") + 1)).alias("class"), "leader.*"
    )
    led = (
        long.join(leaders, ["token", "class"])
        .where((F.col("id") != F.col("b")) & near)
        .groupBy(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
        .agg(F.count("*").alias("times"), F.min(F.least("n_shingles", "b_size")).alias("size"))
        .where(F.col("times") >= F.least(F.lit(LEAST_SHARED), F.ceil(F.col("size") * percent / 100)))
        .select("a", "b")
    )
    prefixes = groups.select("id", "n_shingles", "prefix")
    sides = [prefixes.toDF(side, f"{side}_size", f"{side}_prefix") for side in "ab"]
    shared = F.size(F.array_intersect("a_prefix", "b_prefix"))
    enough = F.least(F.lit(LEAST_SHARED), F.ceil(F.least("a_size", "b_size") * percent / 100))
    return (
        pairs.unionByName(led)
        .distinct()
        .join(sides[0], "a")
        .join(sides[1], "b")
        .where(F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent)
        .withColumn("shared", shared)
        .where(F.col("shared") >= enough)
        .select("a", "b", "shared")
    )


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least `percent` / 100."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "a_text"):
            sets = [shingle_sets([t.encode() for t in part[c].to_pylist()], size) for c in ("a_text", "b_text")]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
            union = np.array([len(x) + len(y) for x, y in zip(*sets)]) - common
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    both = pairs.select("a", "b").join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def whole_sets(texts: DataFrame, size: int) -> DataFrame:
    """All shingles of texts (id, component, text): id, component, n_shingles, token."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets([t.encode() for t in part["text"].to_pylist()], size)
            counts = [len(s) for s in sets]
            rows = pa.array(np.repeat(np.arange(len(sets)), counts))
            yield pa.record_batch(
                [
                    part["id"].take(rows),
                    part["component"].take(rows),
                    pa.array(np.repeat(counts, counts).astype(np.int64)),
                    pa.array(np.concatenate(sets).view(np.int64)),
                ],
                names=["id", "component", "n_shingles", "token"],
            )

    return texts.select("id", "component", "text").mapInArrow(
        cut, "id long, component long, n_shingles long, token long"
    )


def pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that may be similar, from `whole_sets`.

    With the rarest shingles first, similar sets share one of those that stand
    before the last `percent` of either set.
    """
    counts = sets.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    common = sets.join(counts, "token").groupBy("id", "component", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("times", "token"))).alias("common")
    )
    # Shingles of no other document come first in the order, and lead nowhere.
    own = F.col("n_shingles") - F.size("common")
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    first = common.withColumn("own", own).select(
        "id", "component", "n_shingles", "own",
        F.posexplode(F.slice("common", F.lit(1), F.greatest(length - own, F.lit(0)).cast("int"))).alias("place", "shingle"),
    )
    first = stored(
        first.select("id", "component", "n_shingles", "shingle.token", (F.col("n_shingles") - F.col("own") - F.col("place")).alias("left")),
        "frequent",
    )
    # Most documents with a shingle lie in one component; the others are compared with all.
    main = (
        first.groupBy("token", "component")
        .agg(F.count("*").alias("times"))
        .groupBy("token")
        .agg(F.max_by("component", F.struct("times", "component")).alias("main"), F.count("*").alias("components"))
        .where("components > 1")
    )
    others = first.join(main.select("token", "main"), "token").where("component <> main")
    a, b = others.alias("a"), first.alias("b")
    return (
        a.join(b, F.col("a.token") == F.col("b.token"))
        .where("a.component <> b.component AND (b.component = a.main OR a.id < b.id)")
        .where(F.least("a.n_shingles", "b.n_shingles") * 100 >= F.greatest("a.n_shingles", "b.n_shingles") * percent)
        .where(F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.n_shingles") + F.col("b.n_shingles")) * percent)
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Components of near-duplicates: (doc_id, n_shingles, component_id).

    Texts are compared by their sets of `size`-word shingles, letters A-Z in
    lower case. Documents link from a Jaccard similarity of `percent` / 100 on,
    and component_id is the smallest doc_id that links lead to. Texts with
    fewer words are one shingle; null and empty texts have none and link with
    nothing. Repeated rows return a row each, rows without a doc_id a null
    component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(set_prefixes(docs, size), "prefixes")
    # One member stands for all documents with its set, one group for all members with its prefix and size.
    members = (
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "fingerprint")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("prefix").alias("prefix"))
    )
    members = stored(members.withColumn("key", F.xxhash64("n_shingles", "prefix")), "members")
    groups = members.groupBy("key", "n_shingles", "prefix").agg(F.min("id").alias("id"), F.sum("copies").alias("copies"))
    groups = stored(groups, "groups")
    grouped = members.select(F.col("id").alias("member"), "key", "n_shingles", "prefix").join(
        groups.drop("copies"), ["key", "n_shingles", "prefix"]
    ).select("id", "member")
    grouped = stored(grouped, "grouped")

    tokens = group_tokens(groups)
    between = (
        group_pairs(groups, tokens, percent)
        .join(grouped.toDF("a", "a_member"), "a")
        .join(grouped.toDF("b", "b_member"), "b")
        .select(F.col("a_member").alias("a"), F.col("b_member").alias("b"), "shared")
    )
    within = grouped.where("id <> member").select(F.col("id").alias("a"), F.col("member").alias("b"), F.lit(PREFIX).alias("shared"))
    pairs = stored(between.unionByName(within), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(ends, "doc_id").dropDuplicates(["doc_id"]), "texts")

    # Each member's likeliest partner first; what this connects needs no further proof.
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    likely = both.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    likely = likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = connected_components(verified(likely, texts, size, percent))
    first = stored(first, "components")
    own = [first.toDF(side, f"{side}_component") for side in "ab"]
    open_pairs = (
        pairs.join(likely, ["a", "b"], "left_anti")
        .join(own[0], "a", "left")
        .join(own[1], "b", "left")
        .where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b"))
    )
    links = verified(open_pairs, texts, size, percent).unionByName(first.toDF("a", "b"))
    components = stored(connected_components(links), "components")

    # Only groups with enough frequent shingles can have a similar one that they share no rarer shingle with.
    enough = F.least(F.lit(LEAST_SHARED), F.ceil(F.col("n_shingles") * percent * percent / 10_000))
    frequent = tokens.where(F.col("length") > LIST).groupBy("id", "n_shingles").agg(F.count("*").alias("times"))
    left = frequent.where(F.col("times") >= enough).select("id").join(grouped, "id").select(F.col("member").alias("node"))
    left = left.join(components, "node", "left").select(
        F.col("node").alias("doc_id"), F.col("node").alias("id"), F.coalesce("component", "node").alias("component")
    )
    left = stored(docs.join(left, "doc_id").dropDuplicates(["doc_id"]), "left")
    across = stored(pairs_across(stored(whole_sets(left, size), "sets"), percent), "across")
    links = verified(across, left.select("id", "text"), size, percent).unionByName(components.toDF("a", "b"))
    components = connected_components(links)

    found = members.select("n_shingles", "fingerprint", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
    found = found.select("n_shingles", "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return sets.join(found, ["n_shingles", "fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
