"""Byte-pair encoding and decoding with a word-level vocabulary file.

Each word keeps its parts and the merge rank of every adjacent pair in two
plain lists. The lowest rank is found by a scan, its boundary is deleted and
only the two neighbouring ranks are looked up again. Words are short, so this
beats a heap; a per-task cache encodes each frequent word once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices

NO_MERGE = 1 << 60
#: Longer words merge every place of the lowest rank in one pass.
SHORT_WORD = 200
#: Words kept encoded in one task before its cache starts anew.
CACHED_WORDS = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """A BPE vocabulary with word ends, read from a tokenizer's JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.width = max(self.tokens) + 1
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[self.vocabulary[left] * self.width + self.vocabulary[right]] = rank
            self.merged.append(self.vocabulary[left + right])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.characters = byte_characters()
        self.cache: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        letters = [self.characters[b] for b in word.encode()]
        letters[-1] += self.word_end
        parts = [self.vocabulary[c] for c in letters if c in self.vocabulary]
        rank_of, width = self.ranks.get, self.width
        ranks = [rank_of(a * width + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            at = ranks.index(lowest)
            parts[at] = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] * width + parts[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] * width + parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        # A merged part only takes part in later merges, so all places of one rank can go at once.
        while len(parts) > 1:
            ranks = [self.ranks.get(a * self.width + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            kept, at = [], 0
            while at < len(parts):
                if at < len(ranks) and ranks[at] == lowest:
                    kept.append(self.merged[lowest])
                    at += 2
                else:
                    kept.append(parts[at])
                    at += 1
            parts = kept
        return parts

    def _encode_plain(self, text: str) -> list[bytes]:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Lower case goes character by character, so a final sigma is an ordinary one.
        words = self.words.findall(text.replace("Σ", "σ").lower())
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in set(words).difference(cache):
            cache[word] = array("i", self.encode_word(word)).tobytes()
        return [cache[w] for w in words]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it count as such."""
        if self.specials is None or not self.specials.search(text):
            return np.frombuffer(b"".join(self._encode_plain(text)), np.int32)
        ids: list[bytes] = []
        for piece in self.specials.split(text):
            ids += [array("i", [self.special[piece]]).tobytes()] if piece in self.special else self._encode_plain(piece)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of the ids, joined by a space; this vocabulary defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode it again: (doc_id, ids array<int>, decoded string).

    `tokenizer` is the path of a JSON description, which goes to the tasks by
    value. A null text counts as empty; empty texts give no ids and an empty
    string. Repeated doc_ids keep a row each; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(description.value)
        for part in text_slices(batches):
            ids = [bpe.encode(t or "") for t in part["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.record_batch(
                [part["doc_id"], pa.ListArray.from_arrays(ends, flat), pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
