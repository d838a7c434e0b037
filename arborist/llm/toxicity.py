"""Toxicity scores by multiple-instance learning.

Labels exist for documents only, yet what makes one toxic is a sentence or
two. Every sentence gets a probability from its words, and a document's is
their noisy-or: it is toxic unless none of its sentences is. Trained on
document labels, the model thereby learns which sentences offend and can
point at them.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices

#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 4_000
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")
SCORED = "doc_id long, score double, offending array<struct<start: int, length: int, score: double>>"


#: Words also count by these many first letters, so that inflected forms share what is learnt.
STEMS = (4, 5, 6)
CACHED_WORDS = 500_000


def word_features(words: set[str]) -> set[str]:
    """The words, and their beginnings marked with a star."""
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def sentence_features(text: str) -> list[set[str]]:
    """The features of the distinct lower-case words of every sentence."""
    return [word_features(set(WORD.findall(s))) for s in SENTENCE.findall(text.lower())]


class ToxicityModel:
    """Word weights and a bias; a sentence's odds are their sum, a document's score the noisy-or."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        # Few words have a weight; a cached word tells at once whether it does.
        self.cache: dict[str, bool] = {}

    def score(self, text: str, offending_from: float) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's score, and (start, length, score) of its offending sentences.

        Sentences without a word of weight say nothing, so length alone makes no text toxic.
        """
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        none_toxic, offending = 0.0, []
        found = self.weighty(lower)
        at = 0
        while at < len(found):
            start = max(lower.rfind(c, 0, found[at][0]) for c in ".!?\n") + 1
            end = SENTENCE.match(lower, start).end()
            words = set()
            while at < len(found) and found[at][0] < end:
                words.add(found[at][1])
                at += 1
            odds = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(words))
            none_toxic -= (odds + math.log1p(math.exp(-odds)) if odds > 0 else math.log1p(math.exp(odds)))
            chance = 1 / (1 + math.exp(-odds))
            if chance >= offending_from:
                offending.append((start, end - start, chance))
        return abs(math.expm1(none_toxic)), offending

    def weighty(self, lower: str) -> list[tuple[int, str]]:
        """Places of the words that have a weight of their own or by their beginning."""
        words = set(WORD.findall(lower))
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        for word in words.difference(self.cache):
            self.cache[word] = not self.weights.keys().isdisjoint(word_features({word}))
        chosen = [w for w in words if self.cache[w]]
        if not chosen:
            return []
        pattern = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(chosen)})(?![^\W\d_])")
        return [(m.start(), m.group()) for m in pattern.finditer(lower)]


def fit_sentences(
    texts: Iterable[str], toxic: np.ndarray, least_documents: int = 4, rounds: int = 400, decay: float = 2e-4
) -> ToxicityModel:
    """Fit by gradient steps on the documents' likelihood.

    Only features of `least_documents` texts or more, and at least twice as
    frequent in toxic texts as in others, can get a weight.
    """
    number: dict[str, int] = {}
    features, sizes, sentences = array("i"), array("i"), array("i")
    for text in texts:
        bags = sentence_features(text)
        sentences.append(len(bags))
        for bag in bags:
            features.extend([number.setdefault(f, len(number)) for f in bag])
            sizes.append(len(bag))
    document = np.repeat(np.arange(len(sentences)), sentences)
    sentence, word = np.repeat(np.arange(len(sizes)), sizes), np.array(features, np.int64)
    owner, kind = np.divmod(np.unique(document[sentence] * max(len(number), 1) + word), max(len(number), 1))
    spread = [np.bincount(kind[toxic[owner] == k], minlength=len(number)) for k in (False, True)]
    rates = [n / max((toxic == k).sum(), 1) for k, n in enumerate(spread)]
    usable = (spread[0] + spread[1] >= least_documents) & (rates[1] >= 2 * rates[0])
    sentence, word = sentence[usable[word]], (np.cumsum(usable) - 1)[word[usable[word]]]
    chosen = [f for f, use in zip(number, usable) if use]
    weights, bias = np.zeros(len(chosen)), -6.0
    step, mean, square = 0.05, np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    balance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for k in range(1, rounds + 1):
        odds = bias + np.bincount(sentence, weights[word], minlength=len(document))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        none = np.exp(np.bincount(document, np.log1p(-np.minimum(chance, 1 - 1e-9)), minlength=len(sentences)))
        # d log-likelihood / d odds of a sentence: its chance, times P(none) / P(some) if the document is toxic.
        factor = balance * np.where(toxic, none / np.maximum(1 - none, 1e-9), -1.0)
        pull = factor[document] * chance
        slope = np.append(np.bincount(word, pull[sentence], minlength=len(weights)) - decay * np.sign(weights), pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = step * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        weights, bias = weights + move[:-1], min(bias + move[-1], -2.0)
    return ToxicityModel({w: float(weights[k]) for k, w in enumerate(chosen) if abs(weights[k]) > 0.25}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most `most` labelled documents, half of them toxic if there are so many.

    `labels` has doc_id and toxic; nulls in either, null texts and documents
    without a label are left out. The sample goes by a hash of the document's
    id, so it does not depend on partitioning. Without toxic documents every
    score is near 0.
    """
    order = F.xxhash64(F.col("doc_id"))
    known = labels.select("doc_id", "toxic").dropna().distinct()
    # Ids first: only the sampled documents' texts are brought together.
    sample = known.where("toxic = 1").orderBy(order).limit(most // 2).unionByName(
        known.where("toxic = 0").orderBy(order).limit(most // 2)
    )
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["text", "toxic"])
    return fit_sentences(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending_from: float = 0.5) -> DataFrame:
    """Score every whole text and locate its offending sentences, as SCORED.

    Starts and lengths count characters. Empty and null texts have no sentence
    and score 0; repeated rows keep a row each; other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = [model.score(t or "", offending_from) for t in part["text"].to_pylist()]
            offending = [[{"start": a, "length": n, "score": s} for a, n, s in found] for _, found in scores]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch(
                [
                    part["doc_id"],
                    pa.array([s for s, _ in scores], pa.float64()),
                    pa.array(offending, kind),
                ],
                names=["doc_id", "score", "offending"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, SCORED)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn_toxicity(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model of a folder of tables, from the labels that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), learn_toxicity(spark, sf_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "offending",
    )
