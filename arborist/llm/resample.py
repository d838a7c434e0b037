"""Drawing the documents that are most like a target, by importance of hashed words.

Every run of words falls into one of a fixed number of buckets. How much more
often the target uses a bucket than the corpus is the bucket's gain, and a
document weighs as much as its runs gain on average. Gumbel noise, fixed by
doc_id, turns the highest scores into a weighted draw without replacement.

Most runs are made of few words. Their checksums are worked out once and sent
to all tasks: for a frequent word the state of its CRC, from which that of a
longer run goes on, and for a frequent pair its bucket. All other runs take
their CRC directly. Both ways give the same buckets, so totals are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.storage import stored
from arborist.operators.prepare import number_rows

#: Frequent runs that are sent to every task, of each length.
HEAD = 50_000
#: Runs that a task counts before it forgets those seen once or rarely.
COUNTED = 1_000_000
#: A-Z in lower case; all other ASCII but a-z and 0-9 separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Runs:
    """Runs of one to `longest` (1 or 2) words, hashed into `buckets`."""

    longest: int = 2
    buckets: int = 10_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


class WordStates(dict):
    """CRC states of frequent words; others are worked out when asked for, and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Head:
    """The frequent words and pairs, with what is known of them beforehand."""

    def __init__(self, words: list[bytes], pairs: list[bytes], runs: Runs):
        self.runs = runs
        self.states = WordStates((w, crc32(w)) for w in words)
        self.pairs = {tuple(p.split(b" ")): crc32(p) % runs.buckets for p in pairs}

    def buckets(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every run of words in a text."""
        states = list(map(self.states.__getitem__, words))
        found = np.array(states, np.int64) % self.runs.buckets
        if self.runs.longest == 1 or len(words) < 2:
            return found
        known = self.pairs.get
        pairs = [
            bucket if (bucket := known(pair)) is not None else crc32(b" " + pair[1], state) % self.runs.buckets
            for pair, state in zip(zip(words, words[1:]), states)
        ]
        return np.concatenate([found, np.array(pairs, np.int64)])


def frequent_runs(texts: DataFrame, length: int) -> list[bytes]:
    """The HEAD most frequent runs of `length` words, about; which ones only matters for speed."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for part in text_slices(batches):
            for text in part["text"].to_pylist():
                words = words_of(text)
                seen.update(words if length == 1 else map(b" ".join, zip(words, words[1:])))
            if len(seen) > COUNTED:
                seen = Counter(dict(seen.most_common(HEAD)))
        top = seen.most_common(HEAD)
        yield pa.record_batch([pa.array([r for r, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], names=["run", "n"])

    counted = texts.select("text").mapInArrow(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return [bytes(r.run) for r in counted.orderBy(F.desc("n"), "run").limit(HEAD).collect()]


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many runs of all texts fall into each bucket; one number per bucket reaches the Spark driver."""
    known = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = known.value.runs.buckets
        totals = np.zeros(size, np.int64)
        for part in text_slices(batches):
            for text in part["text"].to_pylist():
                totals += np.bincount(known.value.buckets(words_of(text)), minlength=size)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(head.runs.buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one run added to all buckets."""
    size = len(corpus)
    likelier = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def importance_weights(docs: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    """Of every document: doc_id, n_words, n_features (runs) and weight, the mean gain of its runs, rounded down."""
    known = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = known.value
        for part in text_slices(batches):
            rows = []
            for text in part["text"].to_pylist():
                words = words_of(text)
                found = head.buckets(words)
                rows.append((len(words), len(found), int(gains[found].sum()) // max(1, len(found))))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.record_batch([part["doc_id"], *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, runs: Runs = Runs(), least_words: int = 20
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, by likeness to the target's texts.

    Returns every document: (doc_id, n_features, weight, score, rank), rank
    counting the drawn ones from 1, the highest score first and ties to the
    smaller doc_id; it is null for the others. The same seed draws the same
    documents whatever the partitioning. Texts are compared in lower case A-Z;
    null and empty ones have no words and the weight 0. Repeated rows count
    and return a row each; rows without a doc_id share one noise and go first
    among ties. An empty target makes frequent words costly, no more. Other
    columns are ignored.
    """
    frequent = [frequent_runs(docs, length) if length <= runs.longest else [] for length in (1, 2)]
    head = Head(*frequent, runs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))

    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    scored = importance_weights(docs, head, gains).select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))).alias("score"),
        (F.col("n_words") < least_words).alias("short"),
    )
    scored = stored(scored, "scored")
    drawn = scored.where("NOT short").count() * percent // 100
    placed = number_rows(scored, "place", ["short", F.desc("score"), "doc_id"])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10, seed=2024, runs=Runs(longest=1))
