"""Curves, areas and running totals against plain counts, and the jobs that choose and cut with them."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from arborist.operators.models import load_tree_model
from arborist.operators.ranking import area_under_curve, running_totals, threshold_curve
from arborist.plans import credit, credit_risk


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scores with many ties, in groups with both classes, with one, and with few rows."""
    rng = random.Random(2)
    rows = [("many", rng.randrange(12) / 10, rng.random() < 0.3) for _ in range(300)]
    rows += [("hits", 0.5, True), ("hits", 0.7, True), (None, 0.2, False), (None, 0.2, True), (None, 0.9, True), ("many", 0.4, None)]
    return rows, spark.createDataFrame(rows, "g string, score double, hit boolean").repartition(5)


def test_running_totals_cross_chunks(spark):
    rows = [("a", k, k % 7) for k in range(200)] + [(None, 1, 5), (None, 0, 2)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    found = running_totals(df, ["v"], [F.desc("k")], within=["g"], chunk=30).collect()
    expected = [(None, 1, 5, 5), (None, 0, 2, 7)]
    sums = accumulate(k % 7 for k in reversed(range(200)))
    expected += [("a", k, k % 7, s) for k, s in zip(reversed(range(200)), sums)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_area_is_the_share_of_pairs_in_order(scored):
    rows, df = scored
    expected = {}
    for group in ("many", "hits", None):
        hits = [s for g, s, h in rows if g == group and h]
        misses = [s for g, s, h in rows if g == group and not h]
        won = sum((a > b) + (a == b) / 2 for a in hits for b in misses)
        expected[group] = won / (len(hits) * len(misses)) if hits and misses else None
    found = {r.g: r.auc for r in area_under_curve(df, "score", F.col("hit"), ["g"]).collect()}
    assert found == pytest.approx(expected)


def test_each_threshold_counts_what_it_flags(scored):
    rows, df = scored
    hits = sum(bool(h) for *_, h in rows)
    expected = []
    for cut in {s for _, s, _ in rows}:
        flagged = [bool(h) for _, s, h in rows if s >= cut]
        caught = sum(flagged)
        wrong = len(flagged) - caught
        expected.append((cut, len(flagged), caught, caught / len(flagged), caught / hits, wrong / (len(rows) - hits)))
    found = sorted(map(tuple, threshold_curve(df, "score", F.col("hit")).collect()))
    assert [pytest.approx(r) for r in sorted(expected)] == found
    only_hits = threshold_curve(df.where("hit"), "score", F.col("hit")).collect()
    assert only_hits and all(r.false_positive_rate is None for r in only_hits)
    assert threshold_curve(df.limit(0), "score", F.col("hit")).collect() == []


def test_default_thresholds_flag_every_client_in_the_end(spark, sf):
    rows = sorted(credit_risk.credit_default_thresholds(spark, sf).collect(), reverse=True)
    clients = credit.eligible_clients(spark, sf).where("split = 'test'")
    assert 1 < len(rows) <= 32 and rows[-1].flagged == clients.count()
    assert rows[-1].recall == rows[-1].false_positive_rate == 1.0
    assert all(a.flagged < b.flagged and a.caught <= b.caught for a, b in zip(rows, rows[1:]))


def test_model_selection_judges_the_winner_only(spark, sf, tmp_path):
    rows = credit_risk.credit_model_selection_job(spark, sf, str(tmp_path)).collect()
    assert {(r.model, r.max_depth) for r in rows} == {("tree", 3), ("tree", 5), ("tree", 10), ("forest", 5), ("forest", 10)}
    (best,) = [r for r in rows if r.chosen]
    assert best.mean_auc == max(r.mean_auc for r in rows) and all(r.test_auc is None for r in rows if not r.chosen)
    model = load_tree_model(spark, f"{tmp_path}/model")
    test = credit_risk.with_default_risk(model, credit.eligible_clients(spark, sf).where("split = 'test'")).collect()
    hits, misses = ([r.risk for r in test if r[credit.LABEL] == k] for k in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in hits for b in misses)
    assert best.test_auc == pytest.approx(won / (len(hits) * len(misses))) and best.test_auc > 0.55


def test_reasons_add_up_to_each_clients_risk(spark, sf):
    reasons = {r.ID: r for r in credit_risk.credit_default_reasons(spark, sf).collect()}
    model, clients = credit.credit_model(spark, sf)
    scored = credit_risk.with_default_risk(model, clients).collect()
    train = [r for r in scored if r.split == "train"]
    base = sum(r[credit.LABEL] for r in train) / len(train)
    defaults = {}
    for r in train:
        defaults.setdefault(reasons[r.ID].probability, []).append(r[credit.LABEL])
    assert len(reasons) == len(scored) and len(defaults) > 3
    assert all(abs(sum(found) / len(found) - risk) < 1e-12 for risk, found in defaults.items())
    for r in scored:
        found = reasons[r.ID]
        assert found.probability == r.risk and abs(found.base - base) < 1e-12
        assert abs(found.base + sum(found.contributions) - found.probability) < 1e-9
        assert found.contributions == sorted(found.contributions, reverse=True)
        assert len(set(found.features)) == len(found.features) == len(found.contributions) > 0
