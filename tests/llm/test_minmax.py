"""Near-duplicates by signatures against comparisons of all pairs."""

import random

import numpy as np

from arborist.llm.minmax import BANDS, near_duplicates, signature_bands
from tests.llm.test_passages import components_of_all_pairs


def variants():
    """Made-up texts: families of variants, chains in which neighbours alone are similar, copies and odd ones."""
    rng = random.Random(21)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts = []
    for size in (40, 90, 300):
        base = [word() for _ in range(size)]
        for _ in range(45):
            own = list(base)
            for _ in range(rng.randrange(1 + size // 40)):
                own[rng.randrange(size)] = word()
            texts.append(" ".join(own))
    chain = [word() for _ in range(260)]
    texts += [" ".join(chain[k : k + 120]) for k in range(0, 140, 7)]
    template = [word() for _ in range(60)]
    texts += [" ".join(template + [word() for _ in range(30)]) for _ in range(60)]
    odd = [None, "", " \n", "One", "one", "a b c d", "A b\tc d", "zz " * 300, "zz " * 9]
    rows = [*texts, *odd, texts[0], texts[3].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_are_those_of_all_pairs(corpus):
    rows = variants()
    expected = {i: (n, c, c == i) for i, (n, c) in components_of_all_pairs(rows, 85).items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(corpus(rows)).collect()}
    assert found == expected and 70 < sum(k for *_, k in found.values()) < len(rows) - 70


def test_repeated_ids_and_missing_ones(corpus):
    a, b = (" ".join(f"{x}{k}" for k in range(30)) for x in "ab")
    rows = [(4, a), (4, a), (4, b), (2, b), (None, a), (9, a), (None, None)]
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(corpus(rows)).collect())
    assert found == [(0, 0, True)] * 2 + [(2, 2, True), (4, 2, False), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_duplicates(corpus([])).collect() == []


def test_bands_agree_as_often_as_the_similarity_says():
    rng = np.random.default_rng(4)
    shared, agree = 0.9, []
    for _ in range(300):
        values = rng.integers(0, 2**63, 1000, np.uint64)
        one, two = signature_bands([values[:950], values[50:]])
        agree.append((one == two).mean())
    assert len(one) == BANDS and abs(np.mean(agree) - shared**6) < 0.03
