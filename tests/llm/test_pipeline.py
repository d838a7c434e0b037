"""The corpus pipeline's stages on made-up documents."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import cut_shared_passages, drop_near_duplicates, drop_poor, drop_toxic


def prose(seed, size=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)


def test_a_row_delivered_twice_stays_once_and_whole(spark):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (2, prose(2)), (3, prose(2))])
    kept = cut_shared_passages(spark, drop_near_duplicates(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, prose(1)), (2, prose(2))]


def test_verdicts_hold_for_rows_without_an_id_and_for_one_text_of_a_shared_id(spark, tmp_path):
    # "blorp" stands for an insult in these made-up texts.
    insults = [prose(k, 40) + " You blorp stone. " * (k % 3 == 0) for k in range(90)]
    documents(spark, list(enumerate(insults))).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    good, toxic, poor = prose(100), prose(101, 40) + " You blorp stone. ", "too short"
    rows = [(None, toxic), (None, poor), (None, good), (None, prose(102)), (5, toxic), (5, poor), (5, prose(103)), (6, good)]
    docs = documents(spark, rows)
    for stage, gone in ((drop_toxic, [toxic]), (drop_poor, [poor])):
        docs = stage(spark, docs, str(tmp_path))
        rows = [row for row in rows if row[1] not in gone]
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(rows, key=str)
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == [(5, prose(103)), (6, good), (None, prose(102))]
