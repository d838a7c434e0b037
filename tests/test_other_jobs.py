"""Furniture, credit, order-risk and document jobs on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arborist.operators.split import hash_split
from arborist.plans import credit, documents, furniture, order_risk
from arborist.sources.csv import write_csv_with_header


def _accuracy(rows, a, b):
    return sum(r[a] == r[b] for r in rows) / len(rows)


@pytest.mark.parametrize("job", [furniture.shape_tree_random_job, furniture.shape_tree_stratified_job])
def test_height_trees(spark, sf, job):
    rows = job(spark, sf).collect()
    assert _accuracy(rows, "shape", "predicted_shape") >= 0.97
    heights = {r["piece_id"]: r["height"] for r in furniture.pieces(spark, sf).collect()}
    for r in rows:
        h = heights[r["piece_id"]]
        if 8 <= h <= 11:
            assert r["predicted_shape"] == "kids_chair"
        elif 16 <= h <= 21:
            assert r["predicted_shape"] == "chair"
        elif 27 <= h <= 36:
            assert r["predicted_shape"] == "table"


def test_shape_grid_and_rules(spark, sf):
    grid = {int(r["height"]): r["predicted_shape"] for r in furniture.shape_tree_grid_job(spark, sf).collect()}
    assert len(grid) == 40
    assert all(grid[h] == "kids_chair" for h in range(8, 12))
    assert all(grid[h] == "chair" for h in range(16, 22))
    assert all(grid[h] == "table" for h in range(27, 40))
    rules = furniture.shape_tree_rules(spark, sf).collect()
    train = furniture.pieces(spark, sf).where("height IS NOT NULL")
    train = hash_split(train, "piece_id", 0.8, seed=100).where("split = 'train'").count()
    assert sum(r["train_rows"] for r in rules) == train
    assert all(r["depth"] <= 5 for r in rules)


def test_shape_confusion_has_nine_cells(spark, sf):
    cm = furniture.shape_tree_confusion(spark, sf).collect()
    assert len(cm) == 9
    total = sum(r["n"] for r in cm)
    assert sum(r["n"] for r in cm if r["actual"] == r["predicted"]) / total >= 0.97


def test_one_hot_tree_depends_only_on_hand_rest(spark, sf):
    rows = furniture.shape_tree_one_hot_job(spark, sf).collect()
    by_value = {}
    for r in rows:
        by_value.setdefault(r["hand_rest"], set()).add(r["predicted_shape"])
    assert all(len(v) == 1 for v in by_value.values())
    assert by_value["n/a"] == {"table"} and by_value["full"] == {"chair"} and by_value["short"] == {"kids_chair"}
    assert _accuracy(rows, "shape", "predicted_shape") >= 0.95


def test_credit_csv_round_trip_keeps_every_row(spark, tiny, tmp_path):
    source = spark.read.parquet(os.path.join(tiny, "credit_clients.parquet"))
    write_csv_with_header(source, str(tmp_path / "csv"))
    typed = credit.ingest_csv(spark, str(tmp_path / "csv"), str(tmp_path / "typed"), expected_rows=source.count())
    assert dict(typed.dtypes)["ID"] == "bigint" and dict(typed.dtypes)["AGE"] == "int"
    assert typed.exceptAll(source.select(*typed.columns)).count() == 0
    assert source.select(*typed.columns).exceptAll(typed).count() == 0
    with pytest.raises(ValueError):
        credit.ingest_csv(spark, str(tmp_path / "csv"), str(tmp_path / "again"), expected_rows=1)


def test_credit_tree(spark, sf):
    rows = credit.credit_default_tree_job(spark, sf).collect()
    assert len({r["ID"] for r in rows}) == len(rows)
    assert {r["predicted"] for r in rows} <= {0, 1}
    cm = credit.credit_tree_confusion(spark, sf).collect()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == len(rows)
    imp = credit.credit_tree_importances(spark, sf).collect()
    assert len(imp) == 23 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    rules = credit.credit_tree_rules(spark, sf).collect()
    assert all(r["depth"] <= 5 and r["prediction"] in (0, 1) for r in rules)
    balance = {(r["split"], r["default_payment_next_month"]): r["n"] for r in credit.credit_class_balance(spark, sf).collect()}
    for cls in (0, 1):
        assert balance[("train", cls)] + balance[("test", cls)] == balance[("all", cls)]


def test_order_risk_tree_reproduces_the_planted_rule(spark, sf):
    model, rows = order_risk.order_risk_model(spark, sf)
    scored = model.score(rows)
    assert scored.where(F.col("planted") != F.col("predicted_label")).count() == 0


def test_document_quality_tree(spark, sf):
    rows = documents.document_quality_tree(spark, sf).collect()
    majority = max(sum(r["quality"] == q for r in rows) for q in (0, 1)) / len(rows)
    acc = _accuracy(rows, "quality", "predicted")
    assert acc >= majority and acc >= 0.90


def test_text_statistics_on_odd_texts(spark):
    # Made-up texts for the test: empty, symbols only, mixed case repeats, tabs and newlines.
    df = spark.createDataFrame([("",), ("!!!",), ("Aa aa AA",), ("x\ty\nz 1",), (None,), ("  two  words ",)], "text string")
    rows = documents.with_text_statistics(df, "text").collect()
    assert tuple(rows[0]) == (0.0, 0.0, 0.0, 0.0)
    assert tuple(rows[1]) == (3.0, 1.0, 1.0, 1.0)
    assert rows[2]["words"] == 3.0 and rows[2]["distinct_ratio"] == pytest.approx(1 / 3)
    assert rows[3]["words"] == 4.0 and rows[3]["symbol_ratio"] == 0.0
    assert tuple(rows[4]) == (0.0, 0.0, 0.0, 0.0)
    assert rows[5]["words"] == 2.0 and rows[5]["distinct_ratio"] == 1.0
