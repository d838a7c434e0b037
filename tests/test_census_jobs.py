"""Census jobs on the sf0.01 tables: the invariants each report promises."""

from __future__ import annotations

import functools
import os
import time
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from arborist.operators import explain
from arborist.operators.split import hash_split
from arborist.plans import census
from arborist.streaming import census as census_stream

CONDITION = re.compile(r"^(\S+) (<=|>|in|not in) (.+)$")


def rule_condition(rule: str):
    """A Spark condition for a rule's text: conditions joined by ' AND '."""
    cond = F.lit(True)
    if not rule:
        return cond
    for part in rule.split(" AND "):
        field, op, value = CONDITION.match(part).groups()
        col = F.col(field)
        if op == "<=":
            cond = cond & (col <= float(value))
        elif op == ">":
            cond = cond & (col > float(value))
        else:
            values = value[1:-1].split(", ")
            inside = col.isin(*values)
            cond = cond & (inside if op == "in" else ~inside)
    return cond


def rule_index(rules: list[str]):
    """Index of the first satisfied rule and the number of satisfied rules."""
    hits = [F.when(rule_condition(r), 1).otherwise(0) for r in rules]
    first = F.lit(-1)
    for i in reversed(range(len(rules))):
        first = F.when(rule_condition(rules[i]), i).otherwise(first)
    return first, functools.reduce(lambda a, b: a + b, hits)


@pytest.fixture(scope="module")
def records(spark, sf):
    return census.valid_records(spark, sf)


@pytest.fixture(scope="module")
def test_count(records):
    return records.where("batch = 'test'").count()


def test_tree_predictions(spark, sf, test_count):
    rows = census.census_tree_job(spark, sf).collect()
    assert len(rows) == test_count == len({r["line_id"] for r in rows})
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["probability"][int(r["prediction"])] == max(r["probability"])
        assert r["predicted_label"] == census.LABELS[int(r["prediction"])]
    acc = census.census_tree_accuracy(spark, sf).first()
    assert acc["test_records"] == test_count and acc["accuracy"] >= 0.76
    assert acc["accuracy"] == pytest.approx(sum(r["predicted_label"] == r["label"] for r in rows) / test_count)


def test_tree_confusion_agrees_with_accuracy(spark, sf, records):
    cm = census.census_tree_confusion(spark, sf).collect()
    acc = census.census_tree_accuracy(spark, sf).first()
    assert len(cm) == 4 and sum(r["n"] for r in cm) == acc["test_records"]
    assert sum(r["n"] for r in cm if r["actual"] == r["predicted"]) == acc["correct"]
    per_label = {r["label"]: r["count"] for r in records.where("batch = 'test'").groupBy("label").count().collect()}
    for label in census.LABELS:
        assert sum(r["n"] for r in cm if r["actual"] == label) == per_label.get(label, 0)


def test_tree_rules_partition_records_and_reproduce_predictions(spark, sf, records):
    rules = census.census_tree_rules(spark, sf).collect()
    texts = [r["rule"] for r in rules]
    first, hits = rule_index(texts)
    checked = records.select("batch", "label", first.alias("rule"), hits.alias("hits"))
    assert checked.where("hits != 1").count() == 0
    assert sum(r["train_rows"] for r in rules) == records.where("batch = 'train'").count()
    assert max(r["depth"] for r in rules) <= 5
    predicted = {r["line_id"]: r["predicted_label"] for r in census.census_tree_predictions(spark, sf).collect()}
    test_rows = records.where("batch = 'test'").select("line_id", first.alias("rule")).collect()
    assert all(rules[r["rule"]]["prediction"] == predicted[r["line_id"]] for r in test_rows)


def test_tree_nodes_are_consistent(spark, sf):
    nodes = {r["node_id"]: r for r in census.census_tree_nodes(spark, sf).collect()}
    for n in nodes.values():
        assert n["depth"] <= 5
        assert n["prediction"] == census.LABELS[max(range(2), key=lambda k: (n["counts"][k], -k))]
        if n["is_leaf"]:
            continue
        kids = [k for k in nodes.values() if k["parent_id"] == n["node_id"]]
        assert len(kids) == 2
        assert [a + b for a, b in zip(kids[0]["counts"], kids[1]["counts"])] == n["counts"]
        total = sum(n["counts"])
        weighted = sum(sum(k["counts"]) / total * k["impurity"] for k in kids)
        assert n["gain"] == pytest.approx(n["impurity"] - weighted, abs=1e-9)


def test_tree_importances_are_named_by_slot(spark, sf):
    imp = census.census_tree_importances(spark, sf).collect()
    slots = [r["field"] for r in census.census_feature_slots(spark, sf).orderBy("slot").collect()]
    assert sorted(r["feature"] for r in imp) == sorted(slots)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in imp) == list(range(1, 12))
    nodes = census.census_tree_nodes(spark, sf).where("NOT is_leaf").collect()
    used = {n["feature"] for n in nodes}
    assert all(r["importance"] == 0.0 for r in imp if r["feature"] not in used)


def test_leaf_support_sums(spark, sf, records):
    support = census.census_leaf_support(spark, sf).collect()
    acc = census.census_tree_accuracy(spark, sf).first()
    assert sum(r["train_rows"] for r in support) == records.where("batch = 'train'").count()
    assert sum(r["test_rows"] for r in support) == acc["test_records"]
    assert sum(r["test_correct"] for r in support) == acc["correct"]
    rules = {r["rule"]: r["prediction"] for r in census.census_tree_rules(spark, sf).collect()}
    for r in support:
        if r["train_high"] * 2 != r["train_rows"]:
            assert (rules[r["rule"]] == census.HIGH) == (r["train_high"] * 2 > r["train_rows"])


def test_counterfactual_and_partial_dependence(spark, sf, records, test_count):
    grids = census.census_category_mapping(spark, sf).where(F.col("field").isin(*census.PD_FIELDS))
    grid_sizes = {r["field"]: r["count"] for r in grids.groupBy("field").count().collect()}
    cf = census.census_counterfactual_scores(spark, sf)
    assert cf.count() == test_count * sum(grid_sizes.values())
    own = records.where("batch = 'test'").select("line_id", "education")
    original = census.census_expanded_scores(spark, sf).select("line_id", F.col("score1").alias("p0"))
    same = cf.where("field = 'education'").join(own, "line_id").where(F.col("value") == F.col("education")).join(original, "line_id")
    assert same.count() == test_count
    assert same.where(F.abs(F.col("p_high") - F.col("p0")) > 1e-12).count() == 0
    pd = census.census_partial_dependence(spark, sf).collect()
    assert all(r["n_rows"] == test_count and 0.0 <= r["mean_p_high"] <= 1.0 for r in pd)
    biased = census.census_partial_dependence_correct_only(spark, sf).collect()
    assert all(r["n_rows"] <= test_count for r in biased)


@pytest.mark.parametrize("settings", [census.TREE, census.NOTEBOOK_FOREST])
@pytest.mark.parametrize("correct_only", [False, True])
def test_cells_give_the_curve_of_all_counterfactual_rows(spark, tiny, settings, correct_only):
    fm = census.fitted(spark, tiny, settings)
    # A made-up record with values that training never saw.
    test = census.valid_records(spark, tiny).where("batch = 'test'")
    test = test.unionByName(test.limit(1).withColumns({"education": F.lit("none"), "workclass": F.lit(None).cast("string"), "age": F.lit(1e9)}))
    grids = {f: sorted(fm.model.category_labels[f]) for f in census.PD_FIELDS}
    keyed = test.withColumn("_key", F.struct("line_id", "label"))
    scores = explain.counterfactual_scores(fm.model, keyed, grids, "_key", census.HIGH)
    if correct_only:
        scores = scores.where("predicted_label = _key.label")
    expected = {(r.field, r.value): (r.n_rows, pytest.approx(r.mean_p_high)) for r in explain.partial_dependence(scores).collect()}
    cells = explain.dependence_by_cells(fm.model, test, grids, census.HIGH, correct_only).collect()
    assert {(r.field, r.value): (r.n_rows, r.mean_p_high) for r in cells} == expected


def test_forest_outputs(spark, sf, records, test_count):
    expanded = census.census_forest_expanded_scores(spark, sf).collect()
    assert len(expanded) == test_count
    for r in expanded:
        assert r["rawPrediction0"] + r["rawPrediction1"] == pytest.approx(50.0)
        assert r["score0"] + r["score1"] == pytest.approx(1.0)
    acc = census.census_forest_accuracy(spark, sf).first()
    assert acc["accuracy"] >= 0.76
    wrong = census.census_forest_misclassified(spark, sf).count()
    assert wrong == acc["test_records"] - acc["correct"]
    imp = census.census_forest_importances(spark, sf).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0) and len(imp) == 11
    rules = census.census_forest_rules(spark, sf)
    assert rules.select("tree_id").distinct().count() == 50 and rules.agg(F.max("depth")).first()[0] <= 10
    for tree in (0, 49):
        texts = [r["rule"] for r in rules.where(F.col("tree_id") == tree).collect()]
        _, hits = rule_index(texts)
        assert records.where(hits != 1).count() == 0
    agree = census.census_tree_forest_agreement(spark, sf).first()
    assert agree["both_correct"] + agree["tree_only"] + agree["forest_only"] + agree["neither"] == test_count
    assert agree["agreement"] == pytest.approx((agree["both_correct"] + agree["neither"]) / test_count)
    assert agree["agreement"] >= 0.85


def test_surrogate(spark, sf, test_count):
    scores = census.census_surrogate_scores(spark, sf).collect()
    assert len(scores) == test_count
    job = census.census_surrogate_job(spark, sf).first()
    f = [r["forest_prediction"] for r in scores]
    s = [r["surrogate_prediction"] for r in scores]
    mean_f = sum(f) / len(f)
    sse = sum((a - b) ** 2 for a, b in zip(s, f))
    sst = sum((a - mean_f) ** 2 for a in f)
    centered = sum((a - mean_f) ** 2 for a in s)
    assert job["agreement"] == pytest.approx(sum(a == b for a, b in zip(f, s)) / len(f))
    assert job["r2"] == pytest.approx(1 - sse / sst)
    assert job["r2_surrogate_centered"] == pytest.approx(1 - sse / centered)
    assert job["forest_accuracy"] >= 0.76 and job["agreement"] >= 0.88
    cm = census.census_surrogate_confusion(spark, sf).collect()
    assert sum(r["n"] for r in cm) == test_count
    assert sum(r["n"] for r in cm if r["forest_label"] == r["surrogate_label"]) / test_count == pytest.approx(job["agreement"])


def test_request_scoring_batch_and_stream_agree(spark, sf):
    reqs = spark.read.parquet(os.path.join(sf, "census_requests.parquet")).dropDuplicates(["request_id"])
    scored = census.census_requests_scoring(spark, sf)
    rejected = census.census_requests_rejected(spark, sf)
    assert scored.count() + rejected.count() == reqs.count()
    assert scored.join(rejected, "request_id").count() == 0
    assert all(0.0 <= r["p_high"] <= 1.0 for r in scored.collect())
    streamed = census_stream.stream_census_requests_scoring(spark, sf)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, scored.collect()))


def test_class_count_stream_survives_a_restart(spark, tiny):
    # The survey lines arrive in two files; the second re-delivers copies of lines from the first.
    lines = spark.read.parquet(os.path.join(tiny, "census_lines.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    try:
        source = os.path.join(work, "source")
        first, second = lines.randomSplit([0.5, 0.5], seed=5)
        first.write.parquet(os.path.join(source, "part1"))
        book = census.read_codebook(spark, tiny)
        out = os.path.join(work, "out")
        census_stream._run(census_stream.start_class_counts(spark, os.path.join(source, "*"), book, out))
        second.unionByName(first.limit(50)).write.parquet(os.path.join(source, "part2"))
        census_stream._run(census_stream.start_class_counts(spark, os.path.join(source, "*"), book, out))
        got = {(r["batch"], r["label"]): r["n"] for r in census_stream.read_class_counts(spark, out).collect()}
        want = {(r["batch"], r["label"]): r["n"] for r in census.census_class_balance(spark, tiny).collect()}
        assert got == want
    finally:
        shutil.rmtree(work)


def test_hourly_volume_counts_every_request_once(spark, sf):
    got = census_stream.stream_request_volume_hourly(spark, sf)
    reqs = spark.read.parquet(os.path.join(sf, "census_requests.parquet"))
    assert got.agg(F.sum("requests")).first()[0] == reqs.select("request_id").distinct().count()


def test_feature_vectors_use_train_dictionaries(spark, sf, records):
    vectors = census.census_feature_vectors(spark, sf)
    assert vectors.count() == records.count()
    mapping = census.census_category_mapping(spark, sf)
    k = {r["field"]: r["count"] for r in mapping.groupBy("field").count().collect()}
    row = vectors.first()
    assert len(row["features"]) == 11
    req = census.census_request_feature_vectors(spark, sf).collect()
    assert all(len(r["features"]) == 11 and r["features"][6] <= k["native-country"] for r in req)


def test_cardinality_estimates_are_within_five_percent(spark, sf):
    approx = {r["field"]: r["approx_distinct"] for r in census.census_cardinality_approx(spark, sf).collect()}
    exact = {r["field"]: r["distinct_values"] for r in census.census_data_quality(spark, sf).groupBy("field").agg(
        F.max("distinct_values").alias("distinct_values")).collect()}
    recs = census.census_records(spark, sf)
    for field in approx:
        true = recs.select(field).where(F.col(field).isNotNull()).distinct().count()
        assert abs(approx[field] - true) <= 0.05 * true, (field, approx[field], true, exact.get(field))


def test_unknown_excluded_field_fails(spark, sf):
    with pytest.raises(ValueError):
        census.census_feature_slots(spark, sf, excluded=("no-such-field",))


def test_unlabeled_record_with_integer_numbers(spark, sf):
    # Made up for this test; "Barge" is no work class of the training data.
    record = {"age": 31, "workclass": "Barge", "fnlwgt": 100000, "education": "Masters", "education-num": 14,
              "marital-status": "Divorced", "occupation": "Sales", "relationship": "Unmarried", "race": "Other",
              "sex": "Female", "capital-gain": 0, "capital-loss": 5, "hours-per-week": 20, "native-country": "Canada"}
    row = census.score_record(spark, sf, record).first()
    assert row["predicted_label"] in census.LABELS and 0.0 <= row["p_high"] <= 1.0
    assert sum(row["probability"]) == pytest.approx(1.0)


def test_mean_score_by_value_covers_every_test_record(spark, sf, test_count):
    rows = census.census_mean_score_by_value(spark, sf).collect()
    for field in {r["field"] for r in rows}:
        assert sum(r["n"] for r in rows if r["field"] == field) == test_count
    assert all(0.0 <= r["mean_p_high"] <= 1.0 for r in rows)


def test_forest_nodes_children_sum_to_parents(spark, sf):
    nodes = census.census_forest_nodes(spark, sf).where("tree_id = 3").collect()
    by_id = {n["node_id"]: n for n in nodes}
    for n in nodes:
        if not n["is_leaf"]:
            kids = [k for k in nodes if k["parent_id"] == n["node_id"]]
            assert len(kids) == 2
            assert [a + b for a, b in zip(kids[0]["counts"], kids[1]["counts"])] == pytest.approx(n["counts"])
    assert by_id[0]["depth"] == 0 and max(n["depth"] for n in nodes) <= 10


def _requests_in_two_files(spark, folder, work):
    """Requests split at the median arrival time into two files; the second also
    re-delivers (as client retries) forty requests of the first."""
    reqs = spark.read.parquet(os.path.join(folder, "census_requests.parquet")).dropDuplicates(["request_id"])
    ordered = reqs.withColumn("_t", F.col("received_at").cast("long"))
    median = ordered.approxQuantile("_t", [0.5], 0.0)[0]
    first = ordered.where(F.col("_t") <= median).drop("_t")
    second = ordered.where(F.col("_t") > median).drop("_t")
    retries = first.orderBy(F.col("received_at").desc(), "request_id").limit(40)
    source = os.path.join(work, "source")
    first.coalesce(1).write.parquet(os.path.join(source, "part1"))
    second.unionByName(retries).coalesce(1).write.parquet(os.path.join(source, "part2"))
    return os.path.join(source, "*", "*.parquet"), reqs


def test_request_stream_in_two_micro_batches_scores_each_request_once(spark, tiny):
    work = tempfile.mkdtemp(prefix="stream-test-")
    try:
        source, reqs = _requests_in_two_files(spark, tiny, work)
        fm = census.fitted(spark, tiny, census.TREE)
        out = os.path.join(work, "out")
        census_stream._run(census_stream.start_request_scoring(spark, source, fm.model, fm.book, out, max_files=1))
        got = census_stream.read_predictions(spark, out)
        assert got.count() == got.select("request_id").distinct().count()
        batch = census.census_requests_scoring(spark, tiny)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
        rejected = spark.read.parquet(os.path.join(out, "rejected"))
        assert got.count() + rejected.select("request_id").distinct().count() == reqs.count()
    finally:
        shutil.rmtree(work)


def test_hourly_stream_in_two_micro_batches_counts_retries_once(spark, tiny):
    work = tempfile.mkdtemp(prefix="stream-test-")
    try:
        source, reqs = _requests_in_two_files(spark, tiny, work)
        out = os.path.join(work, "out")
        census_stream._run(census_stream.start_hourly_volume(spark, source, out, max_files=1))
        got = {(r["client"], r["window_start"]): r["requests"] for r in census_stream.read_hourly_volume(spark, out).collect()}
        want = {
            (r["client"], r["window_start"]): r["n"]
            for r in reqs.groupBy("client", F.date_trunc("hour", "requested_at").alias("window_start"))
            .agg(F.count_distinct("request_id").alias("n")).collect()
        }
        assert got == want
    finally:
        shutil.rmtree(work)


def test_confident_errors_are_the_most_confident_misclassifications(spark, sf):
    top = census.census_forest_confident_errors(spark, sf).collect()
    wrong = census.census_forest_misclassified(spark, sf).collect()
    assert len(top) == min(20, len(wrong))
    assert all(r["label"] != r["predicted_label"] for r in top)
    cutoff = min(r["confidence"] for r in top)
    assert sum(abs(r["p_high"] - 0.5) > cutoff + 1e-12 for r in wrong) <= len(top)


def test_depth_sweep(spark, sf):
    train = census.valid_records(spark, sf).where("batch = 'train'")
    held_out = hash_split(train, "line_id", 0.8, seed=100).where("split = 'test'").count()
    rows = sorted(census.census_tree_depth_sweep(spark, sf).collect(), key=lambda r: r["max_depth"])
    assert [r["max_depth"] for r in rows] == list(range(1, 11))
    assert all(r["held_out_records"] == held_out and 0.0 <= r["accuracy"] <= 1.0 for r in rows)
    assert all(r["accuracy"] == pytest.approx(r["correct"] / held_out) for r in rows)
    assert all(a["nodes"] <= b["nodes"] for a, b in zip(rows, rows[1:]))
    assert rows[4]["accuracy"] >= 0.76


def test_jobs_write_every_report(spark, tiny, tmp_path):
    out = str(tmp_path / "tree")
    census.census_tree_job(spark, tiny, out=out)
    for report in ("accuracy", "confusion", "importances", "rules", "misclassified", "categories",
                   "partial_dependence", "predictions"):
        assert spark.read.parquet(os.path.join(out, report)).count() > 0, report
    acc = spark.read.parquet(os.path.join(out, "accuracy")).first()
    assert acc["test_records"] == spark.read.parquet(os.path.join(out, "predictions")).count()
    nb = str(tmp_path / "notebook")
    census.census_tree_notebook_job(spark, tiny, out=nb)
    record = spark.read.parquet(os.path.join(nb, "new_record")).first()
    assert record["predicted_label"] in census.LABELS
    assert spark.read.parquet(os.path.join(nb, "age_counts")).count() > 0


def test_forest_size_sweep(spark, tiny):
    rows = sorted(census.census_forest_size_sweep(spark, tiny, sizes=(5, 10)).collect(), key=lambda r: r["num_trees"])
    assert [r["num_trees"] for r in rows] == [5, 10]
    test_records = census.valid_records(spark, tiny).where("batch = 'test'").count()
    assert all(r["test_records"] == test_records and r["fit_seconds"] > 0 for r in rows)
    assert all(r["accuracy"] == pytest.approx(r["correct"] / test_records) for r in rows)


def test_forest_jobs_write_every_report(spark, tiny, tmp_path):
    out = str(tmp_path / "forest")
    predictions = census.census_forest_job(spark, tiny, out=out)
    for report in ("accuracy", "confusion", "importances", "rules", "misclassified", "categories",
                   "partial_dependence", "predictions"):
        assert spark.read.parquet(os.path.join(out, report)).count() > 0, report
    assert spark.read.parquet(os.path.join(out, "predictions")).count() == predictions.count()
    nb = str(tmp_path / "notebook_forest")
    census.census_forest_notebook_job(spark, tiny, out=nb)
    rules = spark.read.parquet(os.path.join(nb, "rules"))
    assert rules.select("tree_id").distinct().count() == 20
    assert spark.read.parquet(os.path.join(nb, "importances")).count() == 14


def test_requests_that_arrive_newest_first_all_count(spark, tiny, tmp_path):
    requests = spark.read.parquet(os.path.join(tiny, "census_requests.parquet")).distinct()
    month = F.month("received_at")
    for m in sorted((r[0] for r in requests.select(month).distinct().collect()), reverse=True):
        requests.where(month == m).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        # The stream takes the oldest file first, so later months go in first.
        time.sleep(0.02)
    query = census_stream.start_hourly_volume(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files=1)
    query.awaitTermination()
    found = census_stream.read_hourly_volume(spark, str(tmp_path / "out")).agg(F.sum("requests")).first()[0]
    assert found == requests.select("request_id").distinct().count()


def test_added_lines_reach_every_query(spark, tiny, tmp_path):
    lines = spark.read.parquet(os.path.join(tiny, "census_lines.parquet"))
    lines.where("line_id % 2 = 0").write.parquet(str(tmp_path / "census_lines.parquet"))
    spark.read.parquet(os.path.join(tiny, "census_fields.parquet")).write.parquet(str(tmp_path / "census_fields.parquet"))
    folder = str(tmp_path)
    before = census.census_class_balance(spark, folder).collect()
    lines.where("line_id % 2 = 1").write.mode("append").parquet(str(tmp_path / "census_lines.parquet"))
    assert sum(r["n"] for r in census.census_class_balance(spark, folder).collect()) > sum(r["n"] for r in before)
