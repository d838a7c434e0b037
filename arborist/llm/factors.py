"""Removing passages that repeat earlier ones, by a relative Lempel-Ziv parse.

The corpus is its own reference, cut into content-defined blocks that are
indexed by their hashes. Every document is parsed against all blocks before
it: from left to right, each factor is the longest piece that continues one
earlier passage, and what no earlier passage holds stays as literals. Only
pieces of at least a window count. A block says nothing of a piece that ends
within it, so there, at the ends of factors, its windows are looked up singly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.repeats import Windows, cut_segments, listed_windows, shared_segments
from arborist.llm.storage import discard, stored
from arborist.llm.words import split_words

GRAM = 6
#: A document: texts that share a doc_id are told apart by a hash.
DOCUMENT = "doc_id long, text_id int"
FACTORS = "array<struct<start: long, length: long, source_id: long, source_text: int, source_start: long>>"


class Factor(NamedTuple):
    """`length` words from `start` on that equal those of an earlier text from `source_start` on."""

    start: int
    length: int
    source_id: int
    source_text: int
    source_start: int


def greedy_factors(matches: list[dict]) -> list[Factor]:
    """Parse a document from left to right, always taking the match that reaches furthest.

    `matches` say which words, `start` to `stop`, equal those of the earlier
    text (`source_id`, `source_text`) that lie `shift` words further. The
    factors don't overlap and hold every matched word once.
    """
    joined: list[list] = []
    for source, start, stop in sorted(((m["source_id"], m["source_text"], m["shift"]), m["start"], m["stop"]) for m in matches):
        # Neighbouring blocks that continue in the same earlier passage are one match.
        if joined and joined[-1][2] == source and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop, source])
    joined.sort()
    factors, at, k = [], 0, 0
    while k < len(joined):
        at = max(at, joined[k][0])
        best = joined[k]
        while k < len(joined) and joined[k][0] <= at:
            best = max(best, joined[k], key=lambda match: match[1])
            k += 1
        if best[1] > at:
            source_id, source_text, shift = best[2]
            factors.append(Factor(at, best[1] - at, source_id, source_text, at + shift))
            at = best[1]
    return factors


def reference_blocks(docs: DataFrame, shape: Windows) -> DataFrame:
    """The blocks of every text: seed, content and place in words."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words([(t or "").encode() for t in part["text"].to_pylist()])
            found = cut_segments(words.hashes, words.first, shape)
            owner = pa.array(found.owner)
            yield pa.record_batch(
                [
                    pa.array(found.seeds.view(np.int64)),
                    pa.array(found.contents.view(np.int64)),
                    part["doc_id"].take(owner),
                    part["text_id"].take(owner),
                    pa.array(found.starts - words.first[found.owner]),
                    pa.array(found.windows.astype(np.int32)),
                ],
                names=["seed", "content", "doc_id", "text_id", "start", "windows"],
            )

    return docs.mapInArrow(cut, f"seed long, content long, {DOCUMENT}, start long, windows int")


def earlier_matches(docs: DataFrame, shape: Windows) -> DataFrame:
    """What each document shares with earlier ones: (doc_id, text_id, matches), as `greedy_factors` takes them."""
    place = F.struct("doc_id", "text_id", "start")
    blocks = stored(shared_segments(reference_blocks(docs, shape)), "blocks")
    index = blocks.groupBy("seed", "content", "mixed", "windows").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    again = blocks.join(index.where("copies > 1").select("seed", "content", "first"), ["seed", "content"])
    document = ["doc_id", "text_id"]
    source = [F.col("first.doc_id").alias("source_id"), F.col("first.text_id").alias("source_text")]
    shift = (F.col("first.start") - F.col("start")).alias("shift")
    stop = (F.col("start") + F.col("windows") - 1 + shape.size).alias("stop")
    whole = again.where(place != F.col("first")).select(*document, "start", stop, *source, shift)

    # Blocks that only begin alike: one copy of each lists its windows.
    ends = index.where("mixed").groupBy("first.doc_id", "first.text_id")
    ends = ends.agg(F.collect_list(F.struct("seed", "first.start", "windows", "copies")).alias("wanted"))
    listed = stored(listed_windows(docs.join(ends, document), shape, lambda t: split_words([t.encode()]).hashes, DOCUMENT), "windows")
    found = listed.groupBy("seed", "hash").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    windows = listed.drop("copies").join(found.where("copies > 1").drop("copies"), ["seed", "hash"])
    windows = windows.where(place != F.col("first")).select(*document, "segment", "start", *source, shift)
    # A block is shorter than two windows, so those that match one passage cover all between them.
    parts = windows.groupBy(*document, "segment", "source_id", "source_text", "shift").agg(
        F.min("start").alias("start"), (F.max("start") + shape.size).alias("stop")
    )
    match = F.struct("start", "stop", "source_id", "source_text", "shift")
    matches = whole.unionByName(parts.drop("segment")).groupBy(*document).agg(F.collect_set(match).alias("matches"))
    matches = stored(matches, "matches")
    discard(blocks)
    discard(listed)
    return matches


def remove_earlier_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word in a run of `window` words that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Words are runs without ASCII white space, compared as they are. Returns
    (doc_id, kept, n_words, n_removed, factors): `kept` holds the other words
    joined by spaces, `factors` says which words went and where they were
    before. Runs are judged on the input. Null and empty texts have no words;
    rows that repeat a doc_id with its text count as one document and return a
    row each; different texts of one doc_id are documents of their own, in an
    order fixed by their hashes; rows without a doc_id are kept whole. Other
    columns are ignored.
    """
    shape = Windows(window, window, min(GRAM, window))
    docs = docs.select("doc_id", F.hash("text").alias("text_id"), "text")
    matches = earlier_matches(docs.where("doc_id IS NOT NULL"), shape)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept, sizes, gone, parsed = [], [], [], []
            for text, found in zip(part["text"].to_pylist(), part["matches"].to_pylist()):
                words, literals, at = (text or "").encode().split(), [], 0
                factors = greedy_factors(found or [])
                for factor in factors:
                    literals += words[at : factor.start]
                    at = factor.start + factor.length
                kept.append(b" ".join(literals + words[at:]))
                sizes.append(len(words))
                gone.append(sum(factor.length for factor in factors))
                parsed.append([factor._asdict() for factor in factors])
            fields = [(name, pa.int32() if name == "source_text" else pa.int64()) for name in Factor._fields]
            yield pa.record_batch(
                [
                    part["doc_id"],
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(sizes, pa.int64()),
                    pa.array(gone, pa.int64()),
                    pa.array(parsed, pa.list_(pa.struct(fields))),
                ],
                names=["doc_id", "kept", "n_words", "n_removed", "factors"],
            )

    return docs.join(matches, ["doc_id", "text_id"], "left").mapInArrow(
        remove, f"doc_id long, kept string, n_words long, n_removed long, factors {FACTORS}"
    )


def earlier_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 20-word passages that the corpus holds earlier, as digests."""
    kept = remove_earlier_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
