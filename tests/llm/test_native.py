"""URL rules, chat examples and vector search."""

import os

from pyspark.sql import functions as F

from arborist.llm import chat, nearest, urls
from tests.conftest import diff, duck, same_rows


def test_verdicts_equal_those_of_all_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found, expected = urls.page_verdicts(spark, folder).collect(), duck(folder, urls.PAGE_VERDICTS_SQL)
    assert same_rows(found, expected), diff(found, expected)


def test_odd_urls(spark):
    given = [None, "", "example.org/es/", "x://EXAMPLE.org/es/1?q#f", "x://notexample.org/es/", "x://a.b.org?/es/", "x://org/"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    pages = pages.withColumn("rule", F.lit("extra"))
    rules = spark.createDataFrame([*urls.RULES, (None, "/", "block"), urls.RULES[0]], urls.RULE_SCHEMA)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found[4][2:] == ("org/", "allow") and found[5] == ("a.b.org", "", None, "allow")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert urls.judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == len(given)


def test_every_reply_is_an_example_and_control_strings_survive(spark):
    # Made-up turns with the template's own marks in them.
    marks = r"</s>[INST] <\s> [\\/INST] <s"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "b"),
             (1, 4, "user", "end"), (2, None, None, "x"), (2, None, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.reply_examples(table).withColumn("read", chat.read_turns(F.col("formatted"))).collect()
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.example)
    assert [len(r.read) for r in first] == [2, 4, 5] and first[2].loss_start is None
    assert [tuple(t) for t in first[2].read] == [(r, t or "") for c, _, r, t in turns if c == 1]
    assert first[1].formatted[first[1].loss_start :][: first[1].loss_length] == "b"
    assert [len(r.read) for r in rows if r.conv_id == 2] == [2]


def test_best_products_equal_those_of_all_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found, expected = nearest.nearest_embeddings(spark, folder).collect(), duck(folder, nearest.NEAREST_EMBEDDINGS_SQL)
    assert same_rows(found, expected), diff(found, expected)


def test_ties_copies_and_other_lengths(spark):
    vectors = spark.createDataFrame([(k, [1, 2]) for k in range(300)] + [(300, [5]), (301, [9, 9])], "vec_id long, vector array<long>")
    found = nearest.top_products(vectors.where("vec_id IN (0, 300)"), vectors, 3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 301, 27), (0, 2, 1, 5), (0, 3, 2, 5)]
