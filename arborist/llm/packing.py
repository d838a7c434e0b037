"""Packing tokenised documents into training sequences without reordering them.

A document's tokens follow those of the one before. Where to cut this stream
into sequences is chosen by dynamic programming over document and sentence
ends: the cost of a cut is the padding of the sequence that it closes plus a
penalty for leaving a text unfinished. The padding is linear in the length, so
a queue of candidates with rising cost gives the best start of every sequence
in constant time.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.bpe import byte_characters

#: The split pattern of byte-level vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that are cut at a time; what the last few sequences hold is carried on.
BLOCK = 1 << 18
#: Costs of a cut in padded tokens; within a sentence, every WORD_STEP-th token may be cut at.
SENTENCE_CUT, WORD_CUT, WORD_STEP = 1, 6, 16
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_encoding(description: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a byte-level BPE description, and which ids end a sentence."""
    spec = json.loads(description)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    ends = np.zeros(max(*ranks.values(), *special.values(), 0) + 1, bool)
    ends[[i for t, i in ranks.items() if any(c in t for c in b".!?\n")]] = True
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special), ends


class ByteEncoder:
    """Encodes texts with a byte-level BPE description; `sentence_ends` says which ids end a sentence."""

    def __init__(self, description: str):
        self.description = description
        self.fast, self.sentence_ends = byte_encoding(description)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its pattern gives up on a million characters of white space. The other library is slower, but does not.
            whole = tokenizers.Tokenizer.from_str(self.description)
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


def best_cuts(nodes: list[int], penalties: list[int], size: int) -> list[int]:
    """Positions among the rising `nodes` that cut them into sequences of at most `size` at least cost.

    nodes[0] is the start, the last node always a cut. Neighbours are at most
    `size` apart. A sequence from i to j costs size - (j - i) + penalties[j].
    """
    # What a start contributes: its own cost plus its position. The queue holds starts in reach, cheapest first.
    queue: deque[tuple[int, int]] = deque([(nodes[0], 0)])
    before = [0] * len(nodes)
    for k in range(1, len(nodes)):
        node = nodes[k]
        while nodes[queue[0][1]] < node - size:
            queue.popleft()
        value, before[k] = queue[0]
        value += size + penalties[k]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, k))
    cuts, k = [], len(nodes) - 1
    while k:
        cuts.append(nodes[k])
        k = before[k]
    return cuts[::-1]


class Packer:
    """Cuts one task's stream of documents into sequences, a block at a time."""

    def __init__(self, size: int, sentence_ends: np.ndarray, first_sequence: int):
        self.size, self.sentence_ends, self.sequence = size, sentence_ends, first_sequence
        self.held: list[tuple[int | None, int, int, np.ndarray]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take one document; yield pieces whenever a block is full."""
        for start in range(0, len(ids), BLOCK):
            part = ids[start : start + BLOCK]
            self.held.append((doc_id, start, len(ids), part))
            self.tokens += len(part)
            if self.tokens >= BLOCK:
                yield self.cut(final=False)

    def cut(self, final: bool) -> pa.RecordBatch:
        """Pieces of all held tokens, without the last few sequences unless `final`."""
        ids = np.concatenate([part for *_, part in self.held])
        starts = np.cumsum([0, *(len(part) for *_, part in self.held)])
        cost = np.full(len(ids) + 1, -1)
        cost[::WORD_STEP] = WORD_CUT
        ends = np.flatnonzero(self.sentence_ends[ids]) + 1
        cost[ends] = SENTENCE_CUT
        cost[starts[1:][[s + len(p) == n for _, s, n, p in self.held]]] = 0
        cost[[0, len(ids)]] = 0
        nodes = np.flatnonzero(cost >= 0)
        cuts = best_cuts(nodes.tolist(), cost[nodes].tolist(), self.size)
        if not final:
            # Later documents hardly change the early cuts; the rest is cut again with them.
            cuts = cuts[: max(1, len(cuts) - 8)]
        bounds = np.array([0, *cuts])
        end = int(bounds[-1])
        begins = np.union1d(starts[starts < end], bounds[:-1])
        stops = np.append(begins[1:], end)
        owner = np.searchsorted(starts, begins, "right") - 1
        window = np.searchsorted(bounds, begins, "right") - 1
        raw = ids.astype("<u4").tobytes()
        pieces = pa.record_batch(
            [
                pa.array([self.held[o][0] for o in owner.tolist()], pa.int64()),
                pa.array(begins - starts[owner] + np.array([s for _, s, *_ in self.held])[owner]),
                pa.array(stops - begins),
                pa.array([raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), stops.tolist())], pa.binary()),
                pa.array([self.held[o][2] for o in owner.tolist()], pa.int64()),
                pa.array(window + self.sequence),
                pa.array(begins - bounds[window]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts)
        rest = int(np.searchsorted(starts, end, "right")) - 1
        held = self.held[rest:]
        if held:
            doc_id, start, total, part = held[0]
            skip = end - int(starts[rest])
            held[0] = (doc_id, start + skip, total, part[skip:])
        self.held, self.tokens = held, len(ids) - end
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut tokenised documents into sequences of at most `size` tokens, a row per piece of a document.

    A document is its byte-level ids followed by `end_id`; a null text counts
    as empty. Returns SCHEMA: where the piece starts in its document, its ids as
    little-endian 32-bit numbers, the document's length, and the piece's
    sequence and place in it. Each task packs the documents that it reads, in
    their order, so no text is shuffled and at most one sequence per task is
    short for want of documents. Repeated rows are packed each; other columns
    are ignored. `tokenizer` is the path of a JSON description.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(description.value)
        packer = Packer(size, encoder.sentence_ends, TaskContext.get().partitionId() << 36)
        for part in text_slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = encoder.encode(text or "")
                yield from packer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if packer.tokens:
            yield packer.cut(final=True)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, each piece's ids as a checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
