"""Highest inner products of many queries at once, against plain comparison."""

import time

import numpy as np
import pytest

from arborist.llm.nearest import ProductIndex


def by_comparison(ids, vectors, own, queries, k):
    found = []
    for asked, query in zip(own.tolist(), queries.tolist()):
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in zip(ids.tolist(), vectors.tolist()) if i != asked]
        found += [(asked, i, -s) for s, i in sorted(scores)[:k]]
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 300, 2**22, 2**28])
def test_a_search_for_many_queries_is_exact_with_ties_and_large_numbers(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (1300, 4))
    ids = rng.permutation(1300) // 2  # every id twice
    asked = rng.integers(0, 1300, 30)
    found = ProductIndex(ids, vectors).search(ids[asked], vectors[asked], 5)
    assert sorted(zip(*[x.tolist() for x in found])) == by_comparison(ids, vectors, ids[asked], vectors[asked], 5)


def test_vectors_without_structure_are_compared_quickly():
    vectors = np.random.default_rng(1).integers(-100, 100, (4096, 64))
    start = time.process_time()
    query, _, _ = ProductIndex(np.arange(4096), vectors).search(np.arange(2000), vectors[:2000], 5)
    # Comparing one query at a time took 20 seconds.
    assert len(query) == 10_000 and time.process_time() - start < 8
