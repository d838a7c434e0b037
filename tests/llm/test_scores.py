"""Toxicity and quality on made-up documents with known answers."""

import random

from arborist.llm.quality import quality_verdicts
from arborist.llm.toxicity import fit_toxicity, score_toxicity

WORDS = "river stone cloud paper green walking number seven often letter".split()


def prose(rng, size):
    return ". ".join(" ".join(rng.choices(WORDS, k=8)) for _ in range(size)) + "."


def test_toxicity_is_learnt_from_documents_and_located_in_sentences(spark, corpus):
    rng = random.Random(2)
    # "blorp" stands for an insult in these made-up texts.
    rows = [(i, prose(rng, 6) + (" You blorp stone. " if i % 3 == 0 else " ") + prose(rng, 6)) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(60, None)], "doc_id long, toxic int")
    model = fit_toxicity(corpus(rows), labels)
    found = {r.doc_id: r for r in score_toxicity(corpus([*rows, (500, None), (501, ""), (502, prose(rng, 3000))]), model).collect()}
    assert all((found[i].score >= 0.7) == (i % 3 == 0) for i in range(60, 120))
    assert found[500].score == found[501].score == 0.0 and found[502].score < 0.7
    span = found[60].offending[0]
    assert rows[60][1][span.start : span.start + span.length].strip() == "You blorp stone."


def test_no_labels_make_no_document_toxic(spark, corpus):
    model = fit_toxicity(corpus([(1, "a b")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(corpus([(1, "a b"), (2, None)]), model).collect()] == [0.0, 0.0]


def test_quality_counts_and_verdicts(corpus):
    rng = random.Random(4)
    good = [(i, prose(rng, 9).replace("stone", f"stone{i}")) for i in range(60)]
    bad = [
        (100, None),
        (101, "too short"),
        (102, " ".join(w + "###" for w in prose(rng, 9).split())),
        (103, "word " * 80),
        (104, "É a\nb\n \nb\n"),
    ]
    found = {r.doc_id: r for r in quality_verdicts(corpus(good + bad)).collect()}
    assert not any(found[i].kept for i, _ in bad)
    assert sum(found[i].kept for i, _ in good) >= 55
    odd = found[104]
    assert (odd.n_words, odd.word_chars, odd.n_dup_lines, odd.base_failed) == (4, 4, 1, True)
    assert found[103].n_repeat_words == 80 and found[102].n_symbols >= 3 * 70
    assert quality_verdicts(corpus([])).collect() == []


def test_one_short_line_again_leaves_a_text_good_and_mostly_repeated_lines_do_not(corpus):
    rng = random.Random(6)
    rows = [(i, prose(rng, 9)) for i in range(60)]
    rows.append((100, f"Read more\n{prose(rng, 9)}\nRead more"))
    # Lines shorter than a repeated run of words, in a made-up text that is little else.
    lines = [" ".join(rng.sample(WORDS, 4)) for _ in range(8)]
    rows.append((101, "\n".join(rng.sample(lines * 4, 32))))
    found = {r.doc_id: r for r in quality_verdicts(corpus(rows)).collect()}
    assert found[100].n_dup_lines == 1 and found[100].kept and not found[101].kept
