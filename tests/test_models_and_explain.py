"""Trees on small built tables: scoring, evaluation and every explanation table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.operators import evaluate, explain, profile
from arborist.operators.models import expand_scores, fit_forest, fit_tree
from arborist.sources.tables import range_grid
from arborist.spec import FeatureSpec

# Made-up pieces: 6 benches, 5 stools and 4 crates, with wide gaps between the kinds.
HEIGHTS = [
    (70, "bench"), (72, "bench"), (75, "bench"), (75, "bench"), (78, "bench"), (80, "bench"),
    (41, "stool"), (43, "stool"), (45, "stool"), (46, "stool"), (48, "stool"),
    (20, "crate"), (22, "crate"), (22, "crate"), (26, "crate"),
]
HEIGHT_SPEC = FeatureSpec("shape", continuous=("height",))


@pytest.fixture(scope="module")
def heights(spark):
    return spark.createDataFrame(HEIGHTS, "height int, shape string").withColumn("height", F.col("height").cast("double"))


@pytest.fixture(scope="module")
def height_tree(heights):
    return fit_tree(heights, HEIGHT_SPEC, max_depth=5, max_bins=32)


def test_label_index_is_by_frequency(height_tree):
    assert height_tree.labels == ["bench", "stool", "crate"]


def test_node_table_of_the_height_tree(spark, height_tree):
    described, paths = explain.tree_tables(spark, height_tree)
    nodes = {r["node_id"]: r for r in explain.node_report(described, paths).collect()}
    assert set(nodes) == {0, 1, 2, 3, 4}
    root = nodes[0]
    assert root["feature"] == "height" and root["threshold"] == 59.0 and root["split_type"] == "continuous"
    assert root["counts"] == [6.0, 5.0, 4.0] and root["parent_id"] is None and root["depth"] == 0
    assert root["impurity"] == pytest.approx(0.657778, abs=1e-6) and root["gain"] == pytest.approx(0.361481, abs=1e-6)
    assert nodes[1]["threshold"] == 33.5 and nodes[1]["gain"] == pytest.approx(0.493827, abs=1e-6)
    assert [nodes[i]["prediction"] for i in (2, 3, 4)] == ["crate", "stool", "bench"]
    assert all(nodes[i]["is_leaf"] and nodes[i]["gain"] is None for i in (2, 3, 4))
    for parent in (0, 1):
        kids = [n for n in nodes.values() if n["parent_id"] == parent]
        assert len(kids) == 2
        assert [sum(x) for x in zip(*[k["counts"] for k in kids])] == nodes[parent]["counts"]


def test_rules_partition_the_grid_and_reproduce_predictions(spark, height_tree):
    described, paths = explain.tree_tables(spark, height_tree)
    rules = {r["rule"]: r for r in explain.leaf_rules(described, paths).collect()}
    assert set(rules) == {"height <= 59 AND height <= 33.5", "height <= 59 AND height > 33.5", "height > 59"}
    assert rules["height > 59"]["prediction"] == "bench" and rules["height > 59"]["train_rows"] == 6
    assert sum(r["train_rows"] for r in rules.values()) == 15
    grid = height_tree.score(range_grid(spark, 0, 90, "height")).select("height", "predicted_label").collect()
    expected = {h: ("crate" if h <= 33 else "stool" if h <= 59 else "bench") for h in range(90)}
    assert {int(r["height"]): r["predicted_label"] for r in grid} == expected


def test_leaf_index_numbers_leaves_by_node_id(spark, height_tree, heights):
    described, paths = explain.tree_tables(spark, height_tree)
    leaf_rule = {r["leaf_index"]: r["prediction"] for r in explain.leaf_rules(described, paths).collect()}
    for r in height_tree.score(heights).collect():
        assert leaf_rule[r["leaf"]] == r["predicted_label"]


def test_raw_scores_are_leaf_counts(height_tree, heights):
    scored = expand_scores(height_tree.score(heights), 3).collect()
    for r in scored:
        assert r["rawPrediction0"] + r["rawPrediction1"] + r["rawPrediction2"] in (4.0, 5.0, 6.0)
        assert r["score0"] + r["score1"] + r["score2"] == pytest.approx(1.0)


def test_importances_follow_from_the_node_table(spark):
    rows = [(float(h), "abc"[i % 3], "hi" if (h > 20) != (i % 7 == 0) else "lo") for i, h in enumerate(range(60))]
    df = spark.createDataFrame(rows, "x double, c string, y string")
    spec = FeatureSpec("y", categorical=("c",), continuous=("x",))
    model = fit_tree(df, spec, max_depth=3, max_bins=32)
    described, _ = explain.tree_tables(spark, model)
    inner = described.where(~F.col("is_leaf")).collect()
    totals = {}
    for n in inner:
        totals[n["field"]] = totals.get(n["field"], 0.0) + n["gain"] * n["raw_count"]
    norm = sum(totals.values())
    imp = {r["feature"]: r for r in explain.feature_importances(spark, model).collect()}
    for field in ("c", "x"):
        assert imp[field]["importance"] == pytest.approx(totals.get(field, 0.0) / norm)
    assert sorted(r["rank"] for r in imp.values()) == [1, 2]


def test_single_leaf_tree_has_zero_importances_and_one_empty_rule(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "a")], "x double, y string")
    model = fit_tree(df, FeatureSpec("y", continuous=("x",)), max_depth=2)
    described, paths = explain.tree_tables(spark, model)
    rules = explain.leaf_rules(described, paths).collect()
    assert len(rules) == 1 and rules[0]["rule"] == "" and rules[0]["depth"] == 0
    assert [r["importance"] for r in explain.feature_importances(spark, model).collect()] == [0.0]


def test_categorical_split_rules_name_values_and_unseen_values_go_to_the_extra_index(spark):
    rows = [("red", "hot")] * 8 + [("blue", "cold")] * 8 + [("green", "cold")] * 3 + [("Red", "cold")] * 1
    df = spark.createDataFrame(rows, "colour string, temp string")
    spec = FeatureSpec("temp", categorical=("colour",))
    model = fit_tree(df, spec, max_depth=2, max_bins=2)
    assert model.classifier.getMaxBins() >= 5
    described, paths = explain.tree_tables(spark, model)
    rules = [r["rule"] for r in explain.leaf_rules(described, paths).collect()]
    assert any(r.startswith("colour in {") for r in rules) and any(r.startswith("colour not in {") for r in rules)
    fresh = spark.createDataFrame([("purple",), (None,), ("red",)], "colour string")
    feats = [r["features"][0] for r in model.featurize(fresh).collect()]
    assert feats[0] == feats[1] == 4.0 and feats[2] == 1.0  # blue and red tie at 8; blue sorts first
    assert model.score(fresh).count() == 3


def test_confusion_counts_keep_never_predicted_classes_and_are_not_transposed(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", "b"), ("c", "a")], "actual string, predicted string")
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluate.confusion_counts(df, "actual", "predicted", ["a", "b", "c"]).collect()}
    assert len(cm) == 9 and cm[("a", "b")] == 2 and cm[("b", "a")] == 0 and cm[("c", "a")] == 1
    assert sum(cm.values()) == 4


def test_accuracy_is_null_on_empty_input(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = evaluate.accuracy(empty, "label", "prediction").first()
    assert row["test_records"] == 0 and row["accuracy"] is None and row["test_error"] is None
    one = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    row = evaluate.accuracy(one, "label", "prediction").first()
    assert row["correct"] == 1 and row["accuracy"] == 0.5 and row["test_error"] == 0.5


def test_fidelity_is_null_when_the_target_is_constant(spark):
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "f double, s double")
    row = explain.fidelity(const, "f", "s").first()
    assert row["agreement"] == 0.5 and row["r2"] is None
    mixed = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "f double, s double")
    row = explain.fidelity(mixed, "f", "s").first()
    assert row["r2"] == pytest.approx(1 - 1 / 1.0)
    assert row["r2_surrogate_centered"] == pytest.approx(1 - 1 / (0.25 + 0.25 + 0.25 + 0.25))


def test_partial_dependence_averages_every_row_unless_asked_otherwise(spark):
    rows = [("x", 1.0 + i % 5, "hi" if i % 2 else "lo") for i in range(40)] + [("y", 1.0 + i % 5, "lo") for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v double, y string").withColumn("id", F.monotonically_increasing_id())
    model = fit_tree(df, FeatureSpec("y", categorical=("g",), continuous=("v",)), max_depth=3)
    cf = explain.counterfactual_scores(model, df, {"g": ["x", "y"]}, "id", "hi")
    assert cf.count() == 2 * df.count()
    pd = {r["value"]: r for r in explain.partial_dependence(cf).collect()}
    assert pd["x"]["n_rows"] == pd["y"]["n_rows"] == 80
    assert 0.0 <= pd["y"]["mean_p_high"] <= pd["x"]["mean_p_high"] <= 1.0


def test_profile_dictionary_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "f string")
    d = {r["value"]: r["idx"] for r in profile.index_dictionary(df, ["f"]).collect()}
    assert d == {"c": 0.0, "a": 1.0, "b": 2.0}
    pos = {r["value"]: r["position"] for r in profile.distinct_values(df, ["f"]).collect()}
    assert pos == {"a": 1, "b": 2, "c": 3}


def test_class_balance_shares_sum_to_one(spark):
    df = spark.createDataFrame([("t", "x"), ("t", "y"), ("t", "y"), ("u", "x")], "b string, l string")
    rows = profile.class_balance(df, "l", by=["b"]).collect()
    for b in ("t", "u"):
        assert sum(r["share"] for r in rows if r["b"] == b) == pytest.approx(1.0)


def test_persisted_node_format_is_pinned(spark, height_tree):
    """The node table is read from the classifier's saved data; pin the columns it relies on."""
    from arborist.session import fresh_path

    path = fresh_path(spark, "model")
    height_tree.classifier.write().save(path)
    raw = spark.read.parquet(f"{path}/data")
    assert {"id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"} <= set(raw.columns)
    assert {"featureIndex", "leftCategoriesOrThreshold", "numCategories"} == set(raw.schema["split"].dataType.names)
    nodes = explain.read_node_table(spark, path, is_forest=False).collect()
    leaves = [n for n in nodes if n["left_child"] is None]
    assert len(leaves) == 3 and all(n["gain"] is None and n["feature_index"] is None for n in leaves)


def test_counterfactual_grid_may_have_many_values(spark, height_tree, heights):
    values = [str(i) for i in range(10_001)]
    scores = explain.counterfactual_scores(height_tree, heights.limit(2), {"height": values}, "shape", "table")
    assert scores.count() == 2 * len(values)
    assert scores.select("value").distinct().count() == len(values)


def test_saved_model_scores_like_the_fitted_one(spark, height_tree, heights):
    from arborist.operators.models import load_tree_model
    from arborist.session import fresh_path

    path = fresh_path(spark, "model")
    height_tree.save(path)
    loaded = load_tree_model(spark, path)
    assert loaded.spec == height_tree.spec and loaded.labels == height_tree.labels
    a = sorted((r["height"], r["predicted_label"]) for r in height_tree.score(heights).collect())
    b = sorted((r["height"], r["predicted_label"]) for r in loaded.score(heights).collect())
    assert a == b


def test_paths_of_a_model_larger_than_the_recursion_cap(spark, heights):
    forest = fit_forest(heights, HEIGHT_SPEC, num_trees=4, max_depth=3, seed=3)
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        described, paths = explain.tree_tables(spark, forest)
        assert paths.count() == described.count() == forest.classifier.totalNumNodes
        assert spark.conf.get(key) == "2"
    finally:
        spark.conf.set(key, before)


def test_a_forest_does_not_depend_on_how_its_input_is_laid_out(spark):
    rows = spark.range(600).selectExpr("id", "double(id * 37 % 101) AS x", "double(id * 53 % 89) AS z",
                                       "IF(id * 37 % 101 + id % 7 > 55, 'a', 'b') AS y")
    spec = FeatureSpec("y", continuous=("x", "z"))
    forests = [fit_forest(rows.repartition(n), spec, num_trees=5, max_depth=4, key="id") for n in (2, 7)]
    first, second = (f.classifier.toDebugString.split("\n", 1)[1] for f in forests)
    assert first == second
