"""Repeated and near-duplicate text against comparisons of everything with everything."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from arborist.llm.factors import greedy_factors, remove_earlier_passages
from arborist.llm.repeats import Windows
from arborist.llm.similar import similar_documents
from arborist.llm.suffixes import remove_repeated_passages, segment_rows, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    """Made-up texts: shared passages at odd places, copies, variants, periodic and empty ones."""
    rng = random.Random(5)
    words = ["ab", "É", "cde,", "f", "ghij", "K", "lm.", "ñop"]
    passage = " ".join(rng.choices(words, k=60))
    plain = [" ".join(rng.choices(words, k=rng.randint(0, 150))) for _ in range(12)]
    shared = [f"{a}{rng.choice(' x')}{passage}{rng.choice(' y')}{b}" for a, b in zip(plain, reversed(plain))]
    partly = [passage[k : k + 130] + plain[k % 12] for k in range(0, 60, 7)]
    variants = [passage.replace("ghij", "GHIJ", 1), passage + " new", passage]
    odd = [None, "", " \n\t", "one", "one", "ONE", "a b c d", "zz " * 300, "q" * 900, "ab\u00a0cd " * 30]
    return list(enumerate(plain + shared + partly + variants + odd))


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(3)
    for _ in range(400):
        symbols = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_earlier_passages_go_and_first_ones_stay(corpus):
    seen, expected = set(), {}
    for doc_id, text in texts():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            run = tuple(words[k : k + 20])
            gone.update(range(k, k + 20) if run in seen else ())
            seen.add(run)
        expected[doc_id] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    found = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_earlier_passages(corpus(texts())).collect()}
    assert found == expected and any(n for *_, n in expected.values())


def test_factors_name_the_earlier_passage_of_each_removed_word(corpus):
    words = {i: WORD.findall(t or "") for i, t in texts()}
    found = remove_earlier_passages(corpus(texts())).collect()
    for row in found:
        end = 0
        for f in row.factors:
            source = words[f.source_id][f.source_start : f.source_start + f.length]
            assert source == words[row.doc_id][f.start : f.start + f.length]
            assert (f.source_id, f.source_start) < (row.doc_id, f.start) and f.start >= end
            end = f.start + f.length
        assert sum(f.length for f in row.factors) == row.n_removed
    assert any(len(row.factors) > 1 for row in found)


def test_parse_takes_the_match_that_reaches_furthest():
    """Blocks 0-30 and 25-50 continue in one source, so together they beat 0-40 of another."""
    match = lambda start, stop, source, shift: dict(start=start, stop=stop, source_id=source, source_text=0, shift=shift)
    found = greedy_factors([match(25, 50, 1, 7), match(0, 40, 2, 0), match(0, 30, 1, 7), match(45, 70, 3, -5), match(90, 110, 1, 0)])
    assert [(f.start, f.length, f.source_id, f.source_start) for f in found] == [(0, 50, 1, 7), (50, 20, 3, 45), (90, 20, 1, 90)]
    assert greedy_factors([]) == []


def test_texts_of_one_id_are_documents_of_their_own(corpus):
    """Made-up texts of different lengths under one doc_id: what they share stays in exactly one of them."""
    rng = random.Random(9)
    own, shared = ([f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (35, 25))
    rows = [(4, " ".join(shared)), (4, " ".join(own + shared)), (4, " ".join(own + shared)), (None, " ".join(shared)), (5, " ".join(shared))]
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_earlier_passages(corpus(rows)).collect())
    first, second = [(4, 25, 0), (4, 60, 25), (4, 60, 25)], [(4, 25, 25), (4, 60, 0), (4, 60, 0)]
    assert found in ([(0, 25, 0), *texts, (5, 25, 25)] for texts in (first, second))


def test_all_copies_of_repeated_bytes_go(corpus):
    size = 100
    data = {i: (t or "").encode() for i, t in texts()}
    starts = Counter(d[k : k + size] for d in data.values() for k in range(len(d) - size + 1))
    expected = {}
    for doc_id, d in data.items():
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - size + 1):
            if starts[d[k : k + size]] > 1:
                gone[k : k + size] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc_id] = (bytes(b for b, g in zip(d, gone) if not g), int(gone.sum()), runs)
    found = remove_repeated_passages(corpus(texts()), size).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected


def test_all_copies_of_repeated_words_go(corpus):
    size = 25
    words = {i: [(m.start(), m[0]) for m in WORD.finditer(t or "")] for i, t in texts()}
    runs = lambda found: [tuple(w for _, w in found[k : k + size]) for k in range(len(found) - size + 1)]
    starts = Counter(run for found in words.values() for run in runs(found))
    expected = {}
    for doc_id, text in texts():
        found, gone = words[doc_id], set()
        for k, run in enumerate(runs(found)):
            gone.update(range(k, k + size) if starts[run] > 1 else ())
        ends = [*(at for at, _ in found[1:]), len(text or "")]
        before = (text or "")[: found[0][0]] if found else text or ""
        expected[doc_id] = before + "".join(text[at:end] for k, ((at, _), end) in enumerate(zip(found, ends)) if k not in gone)
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_passages(corpus(texts()), size, words=True).collect()}
    assert kept == expected and any(len(kept[i]) < len(t or "") for i, t in texts())


def test_segments_are_cut_in_little_memory():
    """Made-up texts of 4 MB in one batch: hashing them all at once would take many times their size."""
    rng = random.Random(6)
    rows = [rng.randbytes(1000).hex() for _ in range(2000)]
    batch = pa.record_batch([pa.array(range(len(rows))), pa.array(rows)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in segment_rows([batch], Windows(400, 200, 16), False))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > len(rows) and peak < 80 << 20


def test_repeated_rows_are_no_copies_of_themselves(corpus):
    """Made-up texts: a row delivered twice keeps its text, while another text of its doc_id loses what they share."""
    rng = random.Random(8)
    own, other, shared = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(3))
    rows = [(1, own), (1, own), (2, other + shared), (2, other + shared), (2, shared)]
    found = sorted((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in remove_repeated_passages(corpus(rows), 100).collect())
    texts = [(1, own, own)] * 2 + [(2, other + shared, other)] * 2 + [(2, shared, "")]
    assert found == sorted((i, len(text), kept) for i, text, kept in texts)


def components_of_all_pairs(rows, percent=75):
    """Shingle count and component of each text, every pair compared."""
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_are_those_of_all_pairs(corpus):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(corpus(texts())).collect()}
    assert found == components_of_all_pairs(texts())


def test_near_duplicates_made_of_frequent_passages_are_found(corpus):
    """Made-up texts put together from a few passages, so that each of their shingles is in many of them."""
    rng = random.Random(11)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(12)]
    rows = [(i, " ".join(passages[k] for k in sorted(rng.sample(range(12), rng.randint(5, 8))))) for i in range(260)]
    expected = components_of_all_pairs(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(corpus(rows)).collect()}
    assert found == expected and 1 < len({c for _, c in expected.values()}) < len(rows)


def test_empty_tables_give_empty_results(corpus):
    none = corpus([])
    for operator in (remove_earlier_passages, remove_repeated_passages, similar_documents):
        assert operator(none).collect() == []
