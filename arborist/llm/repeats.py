"""Finding every window of a fixed length that occurs twice in a corpus.

Comparing all windows would shuffle many times the text. Instead each window
is owned by an anchor, the place of the smallest hash in its first part, so
equal windows have equal anchors. The windows of one anchor form a segment,
and three levels settle them, each for what the one before leaves open:

1. seed: what follows the anchor within all its windows. Windows of a seed
   that occurs once are unique; that is most of the text.
2. content: equal segments repeat as a whole.
3. window: where segments of one seed differ, at the ends of a repeated
   passage, one copy of each lists its windows one by one.

All keys are counted with partial aggregates, and rows meet their counts in
joins that Spark can split, so a passage in every document is no hot spot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.storage import discard, stored
from arborist.llm.words import RunHashes, mix, window_hashes

PLACE = "doc_id long, start long, windows int"


@dataclass(frozen=True)
class Windows:
    """Windows of `size` units; anchors are the least `gram` within their first `reach` units."""

    size: int
    reach: int
    gram: int


@dataclass
class Segments:
    """Segments of a batch: anchor and first window (unit positions), number of windows, keys, text."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    seeds: np.ndarray
    contents: np.ndarray
    owner: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[: len(values) - step], values[step:])
        held += step
    return values


def cut_segments(units: np.ndarray, bounds: np.ndarray, shape: Windows) -> Segments:
    """Segments of texts whose unit hashes are concatenated; text k has units bounds[k] to bounds[k + 1]."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(units)) >= shape.size)
    if not len(at):
        return Segments(*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)), at)
    bits = np.uint64(len(units).bit_length())
    grams = window_hashes(units, shape.gram) >> bits << bits
    # The position in the low bits makes the leftmost of equal grams the least.
    least = _sliding_least(grams | np.arange(len(grams), dtype=np.uint64), shape.reach - shape.gram + 1)
    anchor = (least[at] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    starts, ends, anchors = at[new], at[last], anchor[new]
    runs = RunHashes(units)
    seeds = runs.at(anchors, anchors + shape.size - shape.reach + shape.gram)
    shift = (anchors - starts) * shape.size + ends - starts
    contents = mix(runs.at(starts, ends + shape.size) + shift.astype(np.uint64))
    return Segments(anchors, starts, ends - starts + 1, seeds, contents, owner[starts])


def shared_segments(segments: DataFrame, copies: str = "1L") -> DataFrame:
    """The segments whose seed occurs more than once, with `mixed`: whether its contents differ.

    `copies` is an SQL expression of how many segments a row stands for.
    """
    seeds = segments.groupBy("seed").agg(
        F.sum(F.expr(copies)).alias("copies"), (F.min("content") != F.max("content")).alias("mixed")
    )
    return segments.join(seeds.where("copies > 1").drop("copies"), "seed")


def listed_windows(
    docs: DataFrame, shape: Windows, units_of: Callable[[str], np.ndarray], names: str = "doc_id long"
) -> DataFrame:
    """The windows of the segments in `wanted`, one by one: seed, hash, the columns `names`, segment, start, copies.

    `docs` has those columns, text, and wanted, an array of (seed, start, windows, copies).
    """
    columns = [name.split()[0] for name in names.split(",")]

    def list_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for row, (text, segments) in enumerate(zip(*(part[c].to_pylist() for c in ("text", "wanted")))):
                runs = RunHashes(units_of(text))
                sizes = np.array([s["windows"] for s in segments])
                starts = np.repeat([s["start"] for s in segments], sizes)
                at = starts + np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.record_batch(
                    [
                        pa.array(np.repeat([s["seed"] for s in segments], sizes)),
                        pa.array(runs.at(at, at + shape.size).view(np.int64)),
                        *(part[c].take(pa.array(np.full(len(at), row))) for c in columns),
                        pa.array(starts),
                        pa.array(at),
                        pa.array(np.repeat([s["copies"] for s in segments], sizes)),
                    ],
                    names=["seed", "hash", *columns, "segment", "start", "copies"],
                )

    return docs.mapInArrow(list_windows, f"seed long, hash long, {names}, segment long, start long, copies long")


def repeated_spans(
    shared: DataFrame, docs: DataFrame, shape: Windows, units_of: Callable[[str], np.ndarray]
) -> DataFrame:
    """Spans of units covered by repeated windows: (doc_id, spans array<struct<start, stop>>).

    `shared` has a row per segment: seed, content, mixed, doc_id, start,
    windows, each place once, and is read more than once. A doc_id stands for
    one text.
    """
    contents = shared.groupBy("seed", "content", "mixed", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    again = shared.join(contents.where("copies > 1").select("seed", "content"), ["seed", "content"])
    whole = again.select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + shape.size).alias("stop"))

    wanted = (
        contents.where("mixed")
        .groupBy(F.col("first.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("seed", "first.start", "windows", "copies")).alias("wanted"))
    )
    # A repeated row would list, and so count, its windows again.
    asked_for = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"])
    listed = stored(listed_windows(asked_for, shape, units_of), "windows")
    found = stored(listed.groupBy("seed", "hash").agg(F.sum("copies").alias("all")).where("all > 1").drop("all"), "repeated")
    # Segments with an equal one elsewhere are settled as a whole.
    windows = listed.where("copies = 1").drop("copies").join(found, ["seed", "hash"])
    # A segment is shorter than two windows, so its repeated windows cover all between them.
    edges = windows.groupBy("doc_id", "segment").agg(
        F.min("start").alias("start"), (F.max("start") + shape.size).alias("stop")
    )
    spans = whole.unionByName(edges.drop("segment")).groupBy("doc_id")
    spans = stored(spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")
    discard(listed)
    discard(found)
    return spans


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of `size` units lie in a span."""
    depth = np.zeros(size + 1, np.int32)
    if spans:
        np.add.at(depth, [s["start"] for s in spans], 1)
        np.add.at(depth, [s["stop"] for s in spans], -1)
    return np.cumsum(depth[:size]) > 0
