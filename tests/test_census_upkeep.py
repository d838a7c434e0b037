"""Monthly retraining and calibrated probabilities of the census models."""

import datetime as dt
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from arborist.operators import prepare
from arborist.operators.calibration import corrected, fit_correction
from arborist.plans import census, census_upkeep


def least_squares_rising(points):
    """Value per score, by merging neighbours that fall: (score, positive) in, {score: value} out."""
    pools = []
    for score in sorted({s for s, _ in points}):
        hits = [p for s, p in points if s == score]
        pools.append([sum(hits), len(hits), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: hits / n for hits, n, scores in pools for s in scores}


def test_correction_is_the_best_rising_function(spark):
    rng = random.Random(4)
    points = [(s, int(rng.random() < s * s)) for s in (rng.randint(1, 9) / 10 for _ in range(300))]
    table = spark.createDataFrame(points, "p double, y int").repartition(5)
    correction = fit_correction(table, "p", F.col("y") == 1)
    expected = least_squares_rising(points)
    asked = spark.createDataFrame([(s,) for s in [0.0, *expected, 0.25, 1.0]], "p double")
    found = {r.p: r.calibrated for r in corrected(asked, "p", correction).collect()}
    assert all(found[s] == pytest.approx(v) for s, v in expected.items())
    assert found[0.0] == found[0.1] and found[1.0] == found[0.9] and found[0.2] <= found[0.25] <= found[0.3]
    assert fit_correction(table.where("p > 2"), "p", F.col("y") == 1) is None
    assert corrected(asked, "p", None).where("p <> calibrated").count() == 0


def test_calibration_job(spark, sf, tmp_path):
    rows = sorted(census_upkeep.census_forest_calibration_job(spark, sf, str(tmp_path)).collect(), key=lambda r: r.p_high)
    test = census.valid_records(spark, sf).where("batch = 'test'")
    assert len(rows) == len({r.line_id for r in rows}) == test.count()
    assert all(0 <= a.calibrated <= b.calibrated <= 1 for a, b in pairwise(rows))
    error = spark.read.parquet(str(tmp_path / "error")).first()
    for column, found in (("p_high", error.before), ("calibrated", error.after)):
        assert found == pytest.approx(sum((r[column] - (r.label == census.HIGH)) ** 2 for r in rows) / len(rows))
    assert error.after < error.before + 0.005


def test_months_are_those_of_utc(spark):
    moments = ["2026-01-31T23:59:59.999999+00:00", "2026-02-01T00:00:00+00:00", "1969-12-31T23:00:00+00:00"]
    table = spark.createDataFrame([(m,) for m in moments], "m string").select(F.col("m").cast("timestamp").alias("m"))
    months = {r[0] for r in table.select(census_upkeep.month_of(F.col("m"))).collect()}
    assert months == {dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(1969, 12, 1)}


def test_retraining_job_tests_each_month_before_it_fits(spark, sf):
    rows = sorted(census_upkeep.census_retraining_job(spark, sf).collect())
    train = census.valid_records(spark, sf).where("batch = 'train'")
    counts = sorted(train.groupBy(census_upkeep.month_of(F.col("loaded_at")).alias("month")).count().collect())
    assert [(r.month, r.test_records) for r in rows] == [tuple(c) for c in counts[1:]]
    assert [r.train_records for r in rows] == [sum(n for _, n in counts[:k]) for k in range(1, len(counts))]
    assert rows[0].retrained_accuracy == rows[0].first_accuracy
    assert all(r.retrained_accuracy > 0.7 and r.first_accuracy > 0.7 for r in rows if r.test_records > 1000)


def test_no_month_without_an_earlier_one(spark, tiny):
    spec = census.read_codebook(spark, tiny).spec(census.EXCLUDED)
    assert census_upkeep.retraining_gain(census.valid_records(spark, tiny).where("false"), spec).collect() == []


def test_months_are_sorted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(prepare, "GATHERED_ROWS", 10)
    loaded = F.timestamp_seconds(F.col("id") * 86_400).alias("loaded_at")
    records = spark.range(1000).select(F.col("id").alias("line_id"), loaded, F.lit("x").alias("marital-status")).coalesce(1)
    dealt = census_upkeep.dealt_by_month(records, ["line_id", "marital-status"])
    parts = [[r.month for r in part] for part in dealt.rdd.glom().collect()]
    assert sum(map(len, parts)) == 1000 and max(map(len, parts)) < 100
    assert all(part == sorted(part) for part in parts)
