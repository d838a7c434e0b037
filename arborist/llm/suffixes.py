"""Removing passages that occur more than once.

Every task cuts its texts into phrases at content-defined anchors and sorts
the suffixes that start there. Equal segments are then neighbours, so a task
reports each of them once with all its places, however many copies it has.
The order serves only that: which passages repeat is found by matching hashes
of segments and windows across the corpus.

The suffix array is built in linear time by grouping: suffixes are put
together by their longest Lyndon prefix, groups are processed from the highest
to the lowest, and a pointer to the previous smaller suffix says which suffix
a finished group extends. A second pass emits every group in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import HASHED_BYTES, text_slices
from arborist.llm.keys import document_key
from arborist.llm.repeats import PLACE, Segments, Windows, covered, cut_segments, repeated_spans, shared_segments
from arborist.llm.storage import discard, stored
from arborist.llm.words import BYTE_CODES, split_words

GRAM = 16


@dataclass
class Units:
    """Consecutive texts as bytes or words: each unit's hash and first byte, and each text's range of units."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def text_units(texts: list[bytes], words: bool) -> Units:
    if words:
        found = split_words(texts)
        return Units(found.data.tobytes(), found.hashes, np.append(found.starts, len(found.data)), found.first)
    data = b"".join(texts)
    return Units(data, BYTE_CODES[np.frombuffer(data, np.uint8)], np.arange(len(data) + 1), np.cumsum([0, *map(len, texts)]))


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in order. The last symbol must be the only 0, the least."""
    size = len(symbols)
    ranks = {s: k for k, s in enumerate(sorted(set(symbols)))}
    group = [ranks[s] for s in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for i, g in enumerate(group):
        members[g].append(i)
    above = [*range(1, len(ranks)), -1]
    below = list(range(-1, len(ranks) - 1))

    previous, done = [-1] * size, bytearray(size)
    at = len(ranks) - 1
    while at >= 0:
        final = members[at]
        if len(final) == 1 and group[final[0]] == at:
            i = final[0]
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            done[i] = 1
            # The only suffix of its group has no others to be told from.
            if j < 0 or len(members[group[j]]) == 1:
                at = below[at]
                continue
            final, done[i] = [i], 0
        else:
            final = sorted([i for i in final if group[i] == at])
        members[at] = final
        extended: dict[int, int] = {}
        for i in final:
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i] = j
            done[i] = 1
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        # Suffixes of one group that this group extends equally often stay together, just above the rest.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            moved.setdefault((times, group[j]), []).append(j)
        for (_, old), suffixes in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(suffixes)
            for j in suffixes:
                group[j] = new
            above.append(above[old])
            below.append(old)
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
        at = below[at]

    free, at, place = [0] * len(members), 0, 0
    while at >= 0:
        free[at] = place
        place += len(members[at])
        at = above[at]
    order, placed = [-1] * size, bytearray(size)
    order[0] = size - 1
    placed[size - 1] = 1
    for k in range(size):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = 1
            j = previous[j]
    return order


def sorted_segments(units: Units, found: Segments, gram: int) -> np.ndarray:
    """The segments in the order of the suffixes at their anchors, up to the end of each text."""
    last = np.append(np.diff(found.owner) != 0, True)
    stops = np.where(last, units.first[found.owner + 1], np.append(found.anchors[1:], 0) + gram)
    phrases = [units.data[a:b] for a, b in zip(units.starts[found.anchors].tolist(), units.starts[stops].tolist())]
    ranks = {p: k + 2 for k, p in enumerate(sorted(set(phrases)))}
    symbols, segment = [], []
    for k, (phrase, ends) in enumerate(zip(phrases, last.tolist())):
        symbols.append(ranks[phrase])
        segment.append(k)
        if ends:
            symbols.append(1)
            segment.append(-1)
    order = np.array([*segment, -1])[suffix_array([*symbols, 0])]
    return order[order >= 0]


def segment_rows(batches: Iterable[pa.RecordBatch], shape: Windows, words: bool) -> Iterator[pa.RecordBatch]:
    """The segments of one task's texts, a row for neighbouring equal ones: seed, content, places in bytes or words."""
    for part in text_slices(batches, limit=HASHED_BYTES):
        units = text_units([(t or "").encode() for t in part["text"].to_pylist()], words)
        found = cut_segments(units.hashes, units.first, shape)
        if not len(found.starts):
            continue
        order = sorted_segments(units, found, shape.gram)
        seeds, contents = found.seeds[order], found.contents[order]
        first = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (contents[1:] != contents[:-1])))
        owner = found.owner[order]
        places = pa.StructArray.from_arrays(
            [
                part["doc_id"].take(pa.array(owner)),
                pa.array(found.starts[order] - units.first[owner]),
                pa.array(found.windows[order].astype(np.int32)),
            ],
            names=["doc_id", "start", "windows"],
        )
        yield pa.record_batch(
            [
                pa.array(seeds[first].view(np.int64)),
                pa.array(contents[first].view(np.int64)),
                pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32), places),
            ],
            names=["seed", "content", "places"],
        )


def repeated_segments(docs: DataFrame, shape: Windows, words: bool) -> DataFrame:
    """The segments of every text, as `segment_rows` gives them."""
    kind = PLACE.replace(" ", ": ").replace(",: ", ", ")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: segment_rows(batches, shape, words), f"seed long, content long, places array<struct<{kind}>>"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 400, words: bool = False) -> DataFrame:
    """Remove each byte in a string of `window` bytes that also starts anywhere else in the corpus.

    With `words`, the window counts words, runs without ASCII white space, and
    each word in a repeated run goes with the white space after it.

    Texts are UTF-8; strings never cross documents, may overlap, and are judged
    on the input, so every copy goes. Returns (doc_id, kept, n_bytes, n_removed,
    n_spans): the remaining bytes, and how many maximal runs went. Null and
    empty texts have no bytes; rows that repeat a doc_id with its text count as
    one document and return a row each, other texts of a doc_id are other
    documents; rows without a doc_id are kept whole. Other columns are ignored.
    """
    # Few anchors of words keep the tables of segments small; what follows an anchor is still long enough to be rare.
    shape = Windows(window, window * 4 // 5, max(1, min(4, window // 5))) if words else Windows(window, window // 2, min(GRAM, window // 2))
    docs = docs.select("doc_id", document_key().alias("key"), "text")
    named = docs.where("doc_id IS NOT NULL").select(F.col("key").alias("doc_id"), "text")
    segments = stored(repeated_segments(named, shape, words), "segments")
    places = shared_segments(segments, "size(places)").select("seed", "content", "mixed", F.inline("places"))
    # A repeated row has its segments at the same places, and is no copy of itself.
    shared = stored(places.distinct(), "shared")
    discard(segments)
    spans = repeated_spans(shared, named, shape, lambda text: text_units([text.encode()], words).hashes)
    discard(shared)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, repeats in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                data = (text or "").encode()
                if not repeats:
                    rows.append((data, len(data), 0, 0))
                    continue
                gone = covered(repeats, len(data))
                if words:
                    starts = text_units([data], words).starts
                    # The white space before the first word stays.
                    lengths = np.diff(np.minimum(starts, len(data)), prepend=0)
                    gone = np.repeat(np.append(False, gone[: len(starts) - 1]), lengths)
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((kept, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [part["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return docs.join(spans.withColumnRenamed("doc_id", "key"), "key", "left").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that the corpus holds twice, as digests."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
