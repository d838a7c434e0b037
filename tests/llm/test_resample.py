"""Weighted draws against buckets and scores worked out one by one."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from arborist.llm import resample as resampling
from arborist.llm.resample import Runs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts():
    words = ["The", "cat-sat", "über", "x1", "ON", "a_b", "mat.", "漢字"]
    long = [" ".join(words[(i * k + k // 3) % 8] for k in range(i % 60)) for i in range(150)]
    return [*enumerate(long), (150, None), (151, ""), (152, "\x00 -"), (None, long[59]), (7, long[7])]


def drawn_one_by_one(rows, target, percent, seed, longest, buckets):
    def found(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    texts = [(doc_id, *found(text)) for doc_id, text in rows]
    corpus, aim = Counter(b for *_, f in texts for b in f), Counter(b for t in target for b in found(t)[1])
    total, wanted = sum(corpus.values()) + buckets, sum(aim.values()) + buckets
    gain = [math.floor(1000 * math.log((aim[b] + 1) * total / ((corpus[b] + 1) * wanted))) for b in range(buckets)]
    results = []
    for doc_id, n_words, f in texts:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        part = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32)))
        results.append((n_words < 20, -score, doc_id is not None, doc_id or 0, (doc_id, len(f), weight, score)))
    results.sort(key=lambda r: r[:4])
    drawn = sum(not r[0] for r in results) * percent // 100
    return Counter((*r[4], k + 1 if k < drawn else None) for k, r in enumerate(results))


@pytest.mark.parametrize(("longest", "head"), [(1, 50_000), (2, 3)])
def test_draws_follow_the_formula_with_any_head(corpus, spark, monkeypatch, longest, head):
    monkeypatch.setattr(resampling, "HEAD", head)
    target = ["the cat sat", "x1 x1 x1 on", None]
    expected = drawn_one_by_one(made_up_texts(), target, 30, 5, longest, 100)
    found = resample(corpus(made_up_texts()), corpus(list(enumerate(target))), 30, 5, Runs(longest, 100)).collect()
    assert Counter(map(tuple, found)) == expected and sum(r[4] is not None for r in expected) > 10


def test_an_empty_table_draws_nothing(corpus):
    assert resample(corpus([]), corpus([]), 10, 1).collect() == []
