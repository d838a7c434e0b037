"""Explaining fitted trees and forests as tables.

* ``node_table`` reads the classifier's own persisted node data (saved once
  to the shared folder), one row per node of every tree, flat, with child ids.
* ``described_nodes`` names features by their vector slot and categories by
  the fitted dictionaries; ``node_paths`` walks root-to-node paths with one
  recursive SQL query, so the depth of the tree never adds plan nodes.
* Rules, leaf support, importances, counterfactual scores, partial dependence
  and surrogate fidelity are built from these tables and from scored rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborist.functions.columns import plain_decimal
from arborist.operators import features as feat
from arborist.operators.models import TreeModel, class_probability
from arborist.session import fresh_path, written
from arborist.spec import FeatureSpec

NODE_PATHS_SQL = """
WITH RECURSIVE paths(tree_id, node_id, parent_id, depth, conditions) AS (
  SELECT tree_id, node_id, CAST(NULL AS INT), 0, CAST(array() AS ARRAY<STRING>)
  FROM {nodes} WHERE node_id = 0
  UNION ALL
  SELECT e.tree_id, e.child_id, e.parent_id, p.depth + 1, concat(p.conditions, array(e.condition))
  FROM paths p JOIN {edges} e ON e.tree_id = p.tree_id AND e.parent_id = p.node_id
)
SELECT tree_id, node_id, parent_id, depth, conditions FROM paths
"""

#: `steps` holds each split passed on the way, with how much it changed the share of a class.
SHARE_STEPS_SQL = """
WITH RECURSIVE walks(tree_id, node_id, share, steps) AS (
  SELECT tree_id, node_id, share, CAST(array() AS ARRAY<STRUCT<field: STRING, change: DOUBLE>>)
  FROM {nodes} WHERE node_id = 0
  UNION ALL
  SELECT e.tree_id, e.child_id, e.share, concat(w.steps, array(named_struct('field', e.field, 'change', e.share - w.share)))
  FROM walks w JOIN {edges} e ON e.tree_id = w.tree_id AND e.parent_id = w.node_id
)
SELECT * FROM walks
"""


def node_table(spark: SparkSession, model: TreeModel, path: str | None = None) -> DataFrame:
    """One row per node of every tree of the classifier.

    Columns: tree_id, node_id, prediction, impurity, counts (class statistics
    at the node), raw_count (training rows reaching it), gain, left_child,
    right_child (null at leaves), feature_index, threshold, left_cats,
    num_categories (-1 for a threshold split). The classifier is written once
    under the shared folder and its node data read back.
    """
    path = path or fresh_path(spark, "model")
    model.classifier.write().save(path)
    return read_node_table(spark, path, model.is_forest)


def tree_tables(
    spark: SparkSession,
    model: TreeModel,
    category_labels: dict[str, list[str]] | None = None,
    path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Described nodes and root-to-node paths of a fitted model, written once.

    Both tables are model-sized; they are written next to the saved model in
    the shared folder and read back, so every report on the model reads two
    small files instead of re-deriving them, and a lost executor loses nothing.
    """
    path = path or fresh_path(spark, "model")
    nodes = node_table(spark, model, path)
    labels = model.category_labels if category_labels is None else category_labels
    described = described_nodes(
        nodes, feat.slot_table(spark, model.spec), feat.dictionary_table(spark, labels), model.labels
    )
    described.write.parquet(f"{path}/described")
    described = spark.read.parquet(f"{path}/described")
    with _recursion_rows(spark, _node_count(model)):
        node_paths(described).write.parquet(f"{path}/paths")
    return described, spark.read.parquet(f"{path}/paths")


def _node_count(model: TreeModel) -> int:
    clf = model.classifier
    return int(clf.totalNumNodes) if model.is_forest else int(clf.numNodes)


@contextmanager
def _recursion_rows(spark: SparkSession, rows: int):
    """Let a recursive query produce ``rows`` rows (one per node) while it runs,
    when that exceeds the session's cap; the setting is restored afterwards."""
    key = "spark.sql.cteRecursionRowLimit"
    current = spark.conf.get(key)  # the session's value or Spark's default
    needed = rows + 1  # the cap must exceed the row count for the query to finish
    raise_cap = 0 <= int(current) < needed
    if raise_cap:
        spark.conf.set(key, str(needed))
    try:
        yield
    finally:
        if raise_cap:
            spark.conf.set(key, current)


def read_node_table(spark: SparkSession, path: str, is_forest: bool) -> DataFrame:
    data = spark.read.parquet(f"{path}/data")
    if is_forest:
        data = data.select(F.col("treeID").alias("tree_id"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree_id"), "*")
    internal = F.col("leftChild") >= 0
    return data.select(
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("id").alias("node_id"),
        "prediction",
        "impurity",
        F.col("impurityStats").alias("counts"),
        F.col("rawCount").alias("raw_count"),
        F.when(internal, F.col("gain")).alias("gain"),
        F.when(internal, F.col("leftChild")).alias("left_child"),
        F.when(internal, F.col("rightChild")).alias("right_child"),
        F.when(internal, F.col("split.featureIndex")).alias("feature_index"),
        F.when(internal & (F.col("split.numCategories") < 0), F.get(F.col("split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.when(internal & (F.col("split.numCategories") >= 0), F.col("split.leftCategoriesOrThreshold")).alias("left_cats"),
        F.when(internal, F.col("split.numCategories")).alias("num_categories"),
    )


def described_nodes(nodes: DataFrame, slots: DataFrame, dictionaries: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Nodes with field names, split types, left category values, label text and
    the condition text each child edge adds.

    ``slots`` is (slot, field, kind) and ``dictionaries`` (field, idx, value);
    both are model-sized and broadcast.
    """
    named = nodes.join(F.broadcast(slots.select(F.col("slot").alias("feature_index"), "field")), "feature_index", "left")
    cats = (
        named.where(F.col("left_cats").isNotNull())
        .select("tree_id", "node_id", "field", F.explode("left_cats").alias("idx"))
        .join(F.broadcast(dictionaries), ["field", "idx"], "left")
        .groupBy("tree_id", "node_id")
        .agg(F.array_sort(F.collect_list(F.coalesce(F.col("value"), F.col("idx").cast("string")))).alias("left_values"))
    )
    label_array = feat.lit_array(list(labels))
    is_leaf = F.col("left_child").isNull()
    categorical = F.col("num_categories") >= 0
    value_set = F.concat(F.lit("{"), F.array_join(F.col("left_values"), ", "), F.lit("}"))
    threshold_text = plain_decimal(F.col("threshold"))
    left_cond = F.when(
        categorical, F.concat_ws(" ", F.col("field"), F.lit("in"), value_set)
    ).otherwise(F.concat_ws(" ", F.col("field"), F.lit("<="), threshold_text))
    right_cond = F.when(
        categorical, F.concat_ws(" ", F.col("field"), F.lit("not in"), value_set)
    ).otherwise(F.concat_ws(" ", F.col("field"), F.lit(">"), threshold_text))
    return named.join(cats, ["tree_id", "node_id"], "left").select(
        "tree_id", "node_id", "left_child", "right_child", "raw_count", "counts", "impurity", "gain",
        is_leaf.alias("is_leaf"),
        "field",
        F.when(~is_leaf, F.when(categorical, "categorical").otherwise("continuous")).alias("split_type"),
        "threshold",
        "left_values",
        "prediction",
        F.get(label_array, F.col("prediction").cast("int")).alias("prediction_label"),
        F.when(~is_leaf, left_cond).alias("left_condition"),
        F.when(~is_leaf, right_cond).alias("right_condition"),
    )


def node_paths(described: DataFrame) -> DataFrame:
    """(tree_id, node_id, parent_id, depth, conditions) from the root to every node."""
    spark = described.sparkSession
    inner = described.where(~F.col("is_leaf"))
    edges = inner.select(
        "tree_id", F.col("node_id").alias("parent_id"), F.col("left_child").alias("child_id"), F.col("left_condition").alias("condition")
    ).unionByName(
        inner.select(
            "tree_id", F.col("node_id").alias("parent_id"), F.col("right_child").alias("child_id"), F.col("right_condition").alias("condition")
        )
    )
    return spark.sql(NODE_PATHS_SQL, nodes=described.select("tree_id", "node_id"), edges=edges)


def node_report(described: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per node: id, parent, depth, leaf flag, split, impurity, gain, counts, label."""
    return described.join(paths, ["tree_id", "node_id"]).select(
        "tree_id",
        F.col("node_id").cast("int").alias("node_id"),
        F.col("parent_id").cast("int").alias("parent_id"),
        F.col("depth").cast("int").alias("depth"),
        "is_leaf",
        F.when(~F.col("is_leaf"), F.col("field")).alias("feature"),
        "split_type",
        "threshold",
        "left_values",
        "impurity",
        "gain",
        "counts",
        F.col("prediction_label").alias("prediction"),
    )


def leaf_rules(described: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per leaf: tree_id, node_id, leaf_index, rule, depth, prediction (label text),
    prediction_index and train_rows.

    ``leaf_index`` numbers a tree's leaves in ascending node id, the numbering
    of the classifier's ``leafCol`` output.
    """
    leaves = described.where(F.col("is_leaf")).join(paths, ["tree_id", "node_id"])
    w = Window.partitionBy("tree_id").orderBy("node_id")
    return leaves.select(
        "tree_id",
        "node_id",
        (F.row_number().over(w) - 1).cast("double").alias("leaf_index"),
        F.array_join(F.col("conditions"), " AND ").alias("rule"),
        F.col("depth").cast("int").alias("depth"),
        F.col("prediction_label").alias("prediction"),
        F.col("prediction").alias("prediction_index"),
        F.col("raw_count").alias("train_rows"),
    )


def leaf_contributions(described: DataFrame, spec: FeatureSpec, class_index: int | None) -> DataFrame:
    """How the splits on the way to each leaf add up to its share of one class.

    Columns: tree_id, leaf_index, base (the class's share among all train rows),
    share (among those in the leaf), and for the features that split the way,
    greatest contribution first, ``features`` and ``contributions``: the summed
    changes of the share. Base and contributions add up to the share.
    """
    total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    share = F.lit(0.0) if class_index is None else F.get("counts", F.lit(class_index)) / total
    nodes = described.select("tree_id", "node_id", "left_child", "right_child", "field", share.alias("share"))
    children = nodes.where("left_child IS NOT NULL").select(
        "tree_id", F.col("node_id").alias("parent_id"), "field", F.explode(F.array("left_child", "right_child")).alias("child_id")
    )
    edges = children.join(nodes.select("tree_id", F.col("node_id").alias("child_id"), "share"), ["tree_id", "child_id"])
    spark = described.sparkSession
    with _recursion_rows(spark, described.count()):
        walks = written(spark.sql(SHARE_STEPS_SQL, nodes=nodes, edges=edges), "walks")
    leaves = walks.join(described.where("is_leaf").select("tree_id", "node_id"), ["tree_id", "node_id"])
    order = Window.partitionBy("tree_id").orderBy("node_id")
    leaves = leaves.withColumn("leaf_index", (F.row_number().over(order) - 1).cast("double"))
    changes = leaves.select("tree_id", "node_id", F.inline("steps")).groupBy("tree_id", "node_id", "field").agg(F.sum("change").alias("change"))
    slot = F.array_position(feat.lit_array(list(spec.features)), F.col("field"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("change")).alias("rank"), slot.alias("slot"), "field", "change")))
    changes = changes.groupBy("tree_id", "node_id").agg(ranked.alias("ranked"))
    base = nodes.where("node_id = 0").select("tree_id", F.col("share").alias("base"))
    return leaves.join(changes, ["tree_id", "node_id"], "left").join(base, "tree_id").select(
        "tree_id", "leaf_index", "base", "share",
        F.coalesce("ranked.field", F.array().cast("array<string>")).alias("features"),
        F.coalesce("ranked.change", F.array().cast("array<double>")).alias("contributions"),
    )


def importance_rows(importances: Sequence[float], slot_names: Sequence[str]) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): rank 1 is the largest, ties by slot."""
    order = sorted(range(len(slot_names)), key=lambda i: (-float(importances[i]), i))
    rank = {slot: r + 1 for r, slot in enumerate(order)}
    return [(slot_names[i], float(importances[i]), rank[i]) for i in range(len(slot_names))]


def feature_importances(spark: SparkSession, model: TreeModel) -> DataFrame:
    """(feature, importance, rank) named by vector slot, never by field-list position."""
    vec = model.classifier.featureImportances.toArray()
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ])
    return spark.createDataFrame(importance_rows(list(vec), list(model.spec.features)), schema)


def counterfactual_scores(
    model: TreeModel,
    rows: DataFrame,
    grids: Mapping[str, Sequence[str]],
    key: str,
    target_label: str,
) -> DataFrame:
    """Score every row again once per (field, grid value), the field set to the value.

    Each input row fans out with one ``explode`` over a constant array of
    (field, value) pairs taken from the fitted dictionaries, so no join is
    needed, and the whole fan-out is scored in a single pass of the model.
    Output: key, field, value, p_<target> probability and predicted_label.

    The output has rows x grid values. The grid travels as one JSON constant,
    so the plan stays small however many values it has.
    """
    pairs = json.dumps([{"field": f, "value": v} for f, values in grids.items() for v in values])
    grid = F.from_json(F.lit(pairs), "array<struct<field: string, value: string>>")
    fanned = rows.select("*", F.explode(grid).alias("_cf"))
    replaced = fanned.select(
        *[
            (F.when(F.col("_cf.field") == F.lit(c), F.col("_cf.value")).otherwise(F.col(c)).alias(c) if c in grids else F.col(c))
            for c in rows.columns
        ],
        F.col("_cf.field").alias("cf_field"),
        F.col("_cf.value").alias("cf_value"),
    )
    scored = model.score(replaced)
    return scored.select(
        key,
        F.col("cf_field").alias("field"),
        F.col("cf_value").alias("value"),
        class_probability("probability", model.class_index(target_label)).alias("p_high"),
        "predicted_label",
    )


def partial_dependence(counterfactual: DataFrame, score: str = "p_high") -> DataFrame:
    """(field, value, n_rows, mean_<score>) over counterfactual rows."""
    return counterfactual.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias(f"mean_{score}")
    )


def cell_values(model: TreeModel) -> list[Column]:
    """Per feature slot, one value for all values that no split of the model tells apart.

    Expects the columns of ``TreeModel.featurize``. Records that agree in all
    of these get the same scores.
    """
    spark = SparkSession.getActiveSession()
    splits = node_table(spark, model).where("left_child IS NOT NULL").select("feature_index", "threshold", "left_cats").distinct().collect()
    labels, columns = model.category_labels, []
    for slot, field in enumerate(model.spec.features):
        own = [s for s in splits if s["feature_index"] == slot]
        if field in labels:
            sides = [set(s["left_cats"]) for s in own]
            first: dict[tuple, float] = {}
            # Unseen values have the index after the last one.
            same = [first.setdefault(tuple(k in side for side in sides), float(k)) for k in range(len(labels[field]) + 1)]
            columns.append(F.get(feat.lit_array(same), F.col(feat.index_column(field)).cast("int")))
        else:
            cuts = feat.lit_array(sorted({s["threshold"] for s in own}) + [float("inf")])
            columns.append(F.get(F.filter(cuts, lambda cut: cut >= F.col(field)), 0))
    return columns


def dependence_by_cells(
    model: TreeModel, rows: DataFrame, grids: Mapping[str, Sequence[str]], target_label: str, correct_only: bool = False
) -> DataFrame:
    """The partial dependence of ``counterfactual_scores``, worked out without scoring every row: (field, value, n_rows, mean_p_high).

    Rows that the model cannot tell apart, the field itself aside, form a cell.
    Each cell is scored once per grid value and weighs as many rows as it has,
    so the work after one count depends on the model and not on the data.
    With ``correct_only``, rows count where the prediction is their own label.
    """
    slots = [f"_slot{k}" for k in range(len(model.spec.features))]
    label = F.col(model.spec.label).alias("_label") if correct_only else F.lit(None).cast("string").alias("_label")
    coded = model.featurize(rows).select(label, *[c.alias(s) for c, s in zip(cell_values(model), slots)])
    cells = written(coded.groupBy("_label", *slots).agg(F.count("*").alias("_n")), "cells")
    fanned = []
    # Cells are small but take long to score, so they must not be put together in a few tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for field, values in grids.items():
        own = slots[model.spec.features.index(field)]
        index = {v: k for k, v in enumerate(model.category_labels[field])}
        points = json.dumps([{"field": field, "value": v, own: float(index.get(v, len(index)))} for v in values])
        grid = F.from_json(F.lit(points), f"array<struct<field: string, value: string, {own}: double>>")
        merged = cells.groupBy("_label", *[s for s in slots if s != own]).agg(F.sum("_n").alias("_n"))
        fanned.append(merged.repartition(tasks).select("*", F.inline(grid)))
    points = VectorAssembler(inputCols=slots, outputCol="features").transform(reduce(DataFrame.unionByName, fanned))
    scored = model.classifier.transform(points)
    if correct_only:
        scored = scored.where(F.get(feat.lit_array(model.labels), F.col("prediction").cast("int")) == F.col("_label"))
    p_high = class_probability("probability", model.class_index(target_label))
    return scored.groupBy("field", "value").agg(
        F.sum("_n").alias("n_rows"), (F.sum(F.col("_n") * p_high) / F.sum("_n")).alias("mean_p_high")
    )


def fidelity(df: DataFrame, target: str, imitation: str, extra: Mapping | None = None) -> DataFrame:
    """Agreement and R^2 of an imitating model's class index against its target model's, in one aggregate.

    r2 = 1 - SSE/SST with SST = sum (f - mean f)^2; r2_surrogate_centered uses
    sum (s - mean f)^2 instead. All sums come from one pass; a zero
    denominator gives null. ``extra`` adds named aggregates to the same pass.
    """
    extra = dict(extra or {})
    f = F.col(target).cast("double")
    s = F.col(imitation).cast("double")
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((f == s).cast("double")).alias("same"),
        F.sum(f).alias("sf"),
        F.sum(f * f).alias("sff"),
        F.sum(s).alias("ss"),
        F.sum(s * s).alias("sss"),
        F.sum((s - f) * (s - f)).alias("sse"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    mean_f = F.try_divide(F.col("sf"), F.col("n"))
    sst = F.col("sff") - F.col("n") * mean_f * mean_f
    ss_centered = F.col("sss") - F.lit(2.0) * mean_f * F.col("ss") + F.col("n") * mean_f * mean_f
    return agg.select(
        F.try_divide(F.col("same"), F.col("n")).alias("agreement"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(sst != 0, sst))).alias("r2"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(ss_centered != 0, ss_centered))).alias("r2_surrogate_centered"),
        "n",
        *extra.keys(),
    )
