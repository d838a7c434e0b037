"""Document quality from weakly supervised rules.

Simple rules look at counts of each text and vote good, bad or abstain. No
rule decides alone: expectation-maximisation over the votes of all documents
estimates how each rule behaves on good and on bad texts, and a document is
kept if its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.batches import text_slices
from arborist.llm.storage import stored
from arborist.llm.words import WHITE, split_words

REPEAT_WINDOW = 5
SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_words", "upper_chars", "n_marks",
)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), range(65, 91))
MARKS = np.isin(np.arange(256), list(b"!?"))
GOOD, ABSTAIN, BAD = 1, 0, -1
MOST_WRONG = 0.001


def _per_text(flags: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[text_starts[1:]] - sums[text_starts[:-1]]


def _words_again(lines: list[bytes]) -> int:
    """Words in lines that an earlier line equals."""
    distinct = set(lines)
    if len(distinct) == len(lines):
        return 0
    return sum(len(x.split()) for x in lines) - sum(len(x.split()) for x in distinct)


def count_signals(texts: list[bytes]) -> list[np.ndarray]:
    """The SIGNALS of each text."""
    words = split_words(texts)
    data, bounds = words.data, words.text_starts
    characters = ~WHITE[data] & ((data & 0xC0) != 0x80)
    at, hashes = words.windows(REPEAT_WINDOW)
    owner = words.owner()
    order = np.lexsort((hashes, owner[at]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[at[order]][1:] == owner[at[order]][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    begins = at[order[repeated]]
    depth = np.bincount(begins, minlength=len(owner) + 1) - np.bincount(
        begins + REPEAT_WINDOW, minlength=len(owner) + 1
    )[: len(owner) + 1]
    covered = np.cumsum(depth)[: len(owner)] > 0
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    return [
        words.counts,
        _per_text(characters, bounds),
        _per_text(SYMBOLS[data], bounds),
        np.array([len(x) - len(set(x)) for x in lines], np.int64),
        np.bincount(owner[covered], minlength=len(texts)),
        np.array([_words_again(x) for x in lines], np.int64),
        _per_text(UPPER[data], bounds),
        _per_text(MARKS[data], bounds),
    ]


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: doc_id and SIGNALS. A null text counts as empty."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [(t or "").encode() for t in part["text"].to_pylist()]
            columns = [pa.array(x.astype(np.int64)) for x in count_signals(texts)]
            yield pa.record_batch([part["doc_id"], *columns], names=["doc_id", *SIGNALS])

    return docs.select("doc_id", "text").mapInArrow(count, ", ".join(f"{c} long" for c in ("doc_id", *SIGNALS)))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: bad beyond one bound, good within another, else it abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    characters = F.greatest(F.col("word_chars"), F.lit(1))

    def vote(value: Column, good_to: float, bad_from: float) -> Column:
        return F.when(value >= bad_from, BAD).when(value <= good_to, GOOD).otherwise(ABSTAIN)

    return {
        "long_enough": vote(-F.col("n_words"), -15, -9),
        "few_symbols": vote(F.col("n_symbols") / words, 0.05, 0.2),
        "few_repeated_words": vote(F.col("n_repeat_words") / words, 0.05, 0.2),
        # By words, since one short line is a large share of the lines of a text that has few.
        "few_repeated_lines": vote(F.col("dup_line_words") / words, 0.1, 0.3),
        "usual_word_length": vote(F.abs(F.col("word_chars") / words - 6.5), 2.5, 4.5),
        "few_capitals": vote(F.col("upper_chars") / characters, 0.15, 0.4),
        "few_exclamations": vote(F.col("n_marks") / words, 0.1, 0.5),
    }


def estimate_rules(
    votes: np.ndarray, counts: np.ndarray, rounds: int = 100
) -> tuple[float, np.ndarray]:
    """Fit the share of good documents and P(vote | good or bad) of each rule.

    `votes` holds distinct vote patterns, `counts` how many documents have each.
    Starts from whether any rule votes bad. Abstaining says nothing, and no rule
    is taken to call more than MOST_WRONG of the good texts bad, else a common
    fault would pass for a kind of good text. Returns the share and an
    array [bad/good, rule, vote + 1].
    """
    good = np.where((votes == BAD).any(1), 0.1, 0.95)
    share = 0.9
    for _ in range(rounds):
        chances = np.zeros((2, votes.shape[1], 3))
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            for vote in (BAD, GOOD):
                # A few imagined documents decide where real ones are rare: good texts pass every rule, bad ones
                # break some of them.
                usual = {(0, BAD): 1.0, (0, GOOD): 2.0, (1, BAD): 0.05, (1, GOOD): 5.0}[k, vote]
                chances[k, :, vote + 1] = (weight[:, None] * (votes == vote)).sum(0) + usual
        chances /= chances.sum(2, keepdims=True)
        chances[:, :, ABSTAIN + 1] = 1
        chances[1, :, BAD + 1] = np.minimum(chances[1, :, BAD + 1], MOST_WRONG)
        share = float(np.clip((counts * good).sum() / max(counts.sum(), 1), 0.5, 0.99))
        logs = np.log(chances)
        rules = np.arange(votes.shape[1])
        odds = math.log(share / (1 - share)) + (logs[1][rules, votes + 1] - logs[0][rules, votes + 1]).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return share, chances


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts, votes and the posterior quality of every document, as (doc_id, SIGNALS, votes, quality, good).

    Documents with a quality of at least `least` are good. Empty and null
    texts get the votes of their zero counts, repeated rows a row each, and an
    empty table gives an empty result. Other columns are ignored.
    """
    rules = rule_votes()
    signals = stored(text_signals(docs), "signals")
    voted = signals.withColumns(rules)
    # At most 3 ** len(rules) patterns, whatever the number of documents.
    patterns = voted.groupBy(*rules).count().toPandas()
    share, chances = estimate_rules(
        patterns[list(rules)].to_numpy(np.int64).reshape(-1, len(rules)), patterns["count"].to_numpy(float)
    )
    evidence = np.log(chances[1] / chances[0])
    odds = reduce(
        Column.__add__,
        (
            F.when(F.col(rule) == BAD, evidence[k, 0]).when(F.col(rule) == GOOD, evidence[k, 2]).otherwise(evidence[k, 1])
            for k, rule in enumerate(rules)
        ),
        F.lit(math.log(share / (1 - share))),
    )
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("good", F.col("quality") >= least)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether it is kept.

    Fewer than 10 words, or over a fifth of them in repeated runs, fail whatever
    the other rules say.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document, the base rules' verdict and whether it is kept."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
