"""Feature shuffles, group rates and score drift of the census tree."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arborist.plans import census, census_audit


def test_shuffled_columns_keep_their_values(spark):
    rows = [(k, f"v{k % 9}" if k % 10 else None, float(k)) for k in range(500)]
    df = spark.createDataFrame(rows, "id long, `a-b` string, x double").repartition(6)
    found = census_audit.permuted_values(df, ["a-b", "x"], "id", seed=1).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(rows, key=lambda r: r[0])
    shuffled = [r.shuffled for r in found]
    assert Counter(s["a-b"] for s in shuffled) == Counter(r[1] for r in rows)
    assert Counter(s["x"] for s in shuffled) == Counter(r[2] for r in rows)
    # Few stay in place, and the two columns move apart.
    assert sum(r.x == r.shuffled["x"] for r in found) < 15
    assert sum(s["a-b"] == rows[int(s["x"])][1] for s in shuffled) < 150


def test_each_column_is_shuffled_without_the_others(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id long, `a-b` string, x double")
    found = sorted((r._column, *r._own) for r in census_audit.own_values(df, ["a-b", "x"], "id").collect())
    assert found == [(0, "a", None), (1, None, 2.0)]


def test_permutation_importances(spark, sf):
    found = {r.feature: r for r in census_audit.census_permutation_importances(spark, sf).collect()}
    accuracy = census.census_tree_accuracy(spark, sf).first().accuracy
    unused = {r.feature for r in census.census_tree_importances(spark, sf).collect() if r.importance == 0}
    assert len(found) == 11 and all(r.accuracy == accuracy for r in found.values())
    assert unused and all(found[f].importance == 0 for f in unused)
    assert min(found["education"].importance, found["marital-status"].importance) >= 0.01
    model, none = census.fitted(spark, sf).model, census.valid_records(spark, sf).limit(0)
    assert {tuple(r)[1:] for r in census_audit.permutation_importances(model, none, "line_id").collect()} == {(None,) * 3}


def test_group_rates_follow_from_the_predictions(spark, sf):
    records = census.scored_test(spark, sf).select("sex", "race", "label", "predicted_label").collect()
    expected = {}
    for key in {(s, r) for a in records for s in (a.sex, None) for r in (a.race, None)}:
        group = [a for a in records if key[0] in (a.sex, None) and key[1] in (a.race, None)]
        if group:
            rate = lambda rows: sum(a.predicted_label == census.HIGH for a in rows) / len(rows) if rows else None
            high, low = ([a for a in group if (a.label == census.HIGH) == h] for h in (True, False))
            expected[key] = (len(group), len(high), rate(group), rate(high), rate(low))
    found = {(r.sex, r.race): tuple(r)[2:] for r in census_audit.census_group_fairness(spark, sf).collect()}
    assert found == expected


def test_mondays_and_score_bands(spark):
    moments = [dt.datetime(2026, 1, 4, 23, 59, 59), dt.datetime(2026, 1, 5), dt.datetime(1969, 12, 31, 5), dt.datetime(2024, 2, 29)]
    df = spark.createDataFrame([(m,) for m in moments], "t timestamp")
    found = [r[0] for r in df.select(census_audit.monday_of(F.col("t"))).collect()]
    assert found == [m.date() - dt.timedelta(m.weekday()) for m in moments]
    values = [0.0, 0.0999, 0.1, 0.3, math.nextafter(0.3, 0), 0.7, 0.9, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    assert [r[0] for r in df.select(census_audit.score_band(F.col("p"))).collect()] == [0, 0, 1, 3, 2, 7, 9, 9]


def test_drift_index_of_a_worked_example(spark):
    df = spark.createDataFrame([([6, 4, 0],), ([0, 0, 0],), ([5, 5, 0],)], "n array<long>")
    found = [r[0] for r in df.select(census_audit.drift_index(F.col("n"), [50, 50, 0])).collect()]
    assert found == [pytest.approx(0.1 * math.log(1.2) - 0.1 * math.log(0.8)), None, pytest.approx(0.0)]


def test_weekly_monitor_follows_from_scored_requests(spark, sf, tmp_path):
    weeks = census_audit.census_scoring_monitor_job(spark, sf, str(tmp_path)).collect()
    requests = census.requests(spark, sf).select("request_id", census_audit.monday_of(F.col("requested_at")).alias("week"))
    of = {r.request_id: r.week for r in requests.collect()}
    scored = {}
    for r in census.census_requests_scoring(spark, sf).collect():
        scored.setdefault(of[r.request_id], []).append(r)
    assert {w.week_start: w.requests for w in weeks} == Counter(of.values())
    for w in weeks:
        rows = scored[w.week_start]
        assert w.rejected == w.requests - len(rows) and w.psi >= 0
        assert w.high_share == pytest.approx(sum(r.predicted_label == census.HIGH for r in rows) / len(rows))
        assert w.mean_p_high == pytest.approx(sum(r.p_high for r in rows) / len(rows))


def test_associations_are_shares_of_entropy(spark):
    rows = [(f"a{k % 6}", f"b{k % 3}", float(k % 4), "same", -0.0 if k % 2 else 0.0) for k in range(120)] + [("a0", "b1", 1.0, "same", 0.0)]
    fields = ["a", "b-c", "x", "one", "zero"]
    df = spark.createDataFrame(rows, "a string, `b-c` string, x double, one string, zero double")

    def entropy(values):
        return -sum(n / len(values) * math.log(n / len(values)) for n in Counter(values).values())

    found = {(r.field, r.given): r.explained for r in census_audit.associations(df, fields).collect()}
    for i, field in enumerate(fields):
        for j, given in enumerate(fields):
            if i != j:
                own = entropy([r[i] for r in rows])
                left = entropy([(r[i], r[j]) for r in rows]) - entropy([r[j] for r in rows])
                expected = pytest.approx(1 - left / own, abs=1e-9) if own else None
                assert found.pop((field, given)) == expected
    assert not found and {r.explained for r in census_audit.associations(df.limit(0), fields).collect()} == {None}


def test_pairs_of_values_are_numbers_that_keep_nulls_apart(spark):
    df = spark.createDataFrame([("", 0.0), (None, -0.0), ("a", None)], "t string, d double")
    pairs = census_audit.coded_pairs(df, ["t", "d"])
    assert {kind for _, kind in pairs.dtypes} == {"int", "bigint"}
    distinct = {(r.a, r.b): r.n for r in pairs.groupBy("a", "b").agg(F.count_distinct("x", "y").alias("n")).collect()}
    assert distinct == {(0, 0): 3, (0, 1): 3, (1, 1): 2}
