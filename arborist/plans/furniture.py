"""Furniture shapes: small trees on height and on a one-hot hand-rest feature.

Pieces are de-duplicated by piece_id (re-delivered copies), split by a hash
of the id, and classified into table, chair or kids_chair.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborist.operators import evaluate, explain
from arborist.operators import features as feat
from arborist.operators.models import TreeModel, fit_tree
from arborist.operators.prepare import deal_by_key, one_row_per_key
from arborist.operators.split import except_remainder, hash_split, stratified_split
from arborist.session import fresh_path
from arborist.sources.tables import input_state, range_grid
from arborist.spec import FeatureSpec

# Fraction of each shape sampled into train by the stratified split.
FRACTIONS = {"table": 0.8, "chair": 0.8, "kids_chair": 0.8}
SHAPES = ("table", "chair", "kids_chair")
SEED = 100
HEIGHT_SPEC = FeatureSpec(label="shape", continuous=("height",))


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Furniture pieces, one row per piece_id."""
    return one_row_per_key(spark.read.parquet(f"{folder}/furniture_pieces.parquet"), "piece_id")


def furniture_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes indexed by piece count, most frequent 0, ties by shape in code point order."""
    counts = pieces(spark, folder).groupBy("shape").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("shape").cast("binary"))
    return counts.select("shape", (F.row_number().over(w) - 1).cast("double").alias("idx"), "n")


def split_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(pieces(spark, folder), "piece_id", "shape", FRACTIONS, seed=SEED)


def furniture_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test per piece: 0.8 of each shape by hash of piece_id, seed 100."""
    return split_pieces(spark, folder).select("piece_id", "shape", "split")


def furniture_split_except_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """The classic sample-then-except test set: distinct triples never sampled into train."""
    split = split_pieces(spark, folder)
    return except_remainder(split, split.where(F.col("split") == "train"), ["height", "hand_rest", "shape"])


def furniture_height_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces, null heights, range and mean height per shape."""
    return pieces(spark, folder).groupBy("shape").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.sum(F.col("height").isNull().cast("long")).alias("null_heights"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.avg("height").alias("mean_height"),
    )


def hand_rest_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Hand rest indexed by frequency and one-hot encoded with the last category dropped."""
    rows = pieces(spark, folder).where(F.col("hand_rest").isNotNull())
    indexer = StringIndexer(inputCol="hand_rest", outputCol="idx", stringOrderType="frequencyDesc").fit(rows)
    indexed = indexer.transform(rows)
    encoded = OneHotEncoder(inputCols=["idx"], outputCols=["vec"], dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("piece_id", "hand_rest", "idx", vector_to_array("vec").alias("one_hot"))


# ---------------------------------------------------------------- height trees

_FITTED: dict = {}


def _height_model(spark: SparkSession, folder: str, stratified: bool) -> tuple[TreeModel, DataFrame]:
    key = (*input_state(spark, folder, "furniture_pieces"), "stratified" if stratified else "random")
    all_pieces = pieces(spark, folder)
    if stratified:
        rows = stratified_split(all_pieces, "piece_id", "shape", FRACTIONS, seed=SEED)
    else:
        rows = hash_split(all_pieces, "piece_id", 0.8, seed=SEED)
    rows = rows.where(F.col("height").isNotNull()).withColumn("height", F.col("height").cast("double"))
    if key not in _FITTED:
        stages = feat.featurizer(HEIGHT_SPEC, all_pieces)
        train = rows.where(F.col("split") == "train")
        _FITTED[key] = fit_tree(train, HEIGHT_SPEC, max_depth=5, max_bins=32, seed=1, stages=stages, key="piece_id")
    return _FITTED[key], rows


def _height_predictions(spark, folder, stratified) -> DataFrame:
    model, rows = _height_model(spark, folder, stratified)
    scored = model.score(rows.where(F.col("split") == "test"))
    return scored.select("piece_id", "shape", F.col("predicted_label").alias("predicted_shape"))


def _write_shape_reports(predictions: DataFrame, rules: DataFrame, out: str) -> None:
    """Write a shape tree's test error and decision rules."""
    evaluate.accuracy(predictions, "shape", "predicted_shape", "test_pieces").write.parquet(f"{out}/accuracy")
    rules.write.parquet(f"{out}/rules")


def _height_job(spark: SparkSession, folder: str, stratified: bool, out: str) -> DataFrame:
    predictions = _height_predictions(spark, folder, stratified)
    model, _ = _height_model(spark, folder, stratified)
    _write_shape_reports(predictions, _rules(spark, model), out)
    return predictions


def shape_tree_random_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Shape from height with a depth-5 tree on a seeded 80/20 hash split; test predictions.

    Writes the test error and the decision rules under ``out``.
    """
    return _height_job(spark, folder, False, out or fresh_path(spark, "shape-tree-random"))


def shape_tree_stratified_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Shape from height with a depth-5 tree on a per-shape split; test predictions.

    Writes the test error and the decision rules under ``out``.
    """
    return _height_job(spark, folder, True, out or fresh_path(spark, "shape-tree-stratified"))


def shape_tree_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Nine (actual, predicted) shape counts of the random-split tree, zero-filled."""
    return evaluate.confusion_counts(_height_predictions(spark, folder, stratified=False), "shape", "predicted_shape", SHAPES)


def shape_tree_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the random-split shape tree."""
    return evaluate.accuracy(_height_predictions(spark, folder, stratified=False), "shape", "predicted_shape", "test_pieces")


def shape_tree_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Heights 0..39 scored by the random-split tree, exposing its decision boundaries."""
    model, _ = _height_model(spark, folder, stratified=False)
    grid = range_grid(spark, 0, 40, "height")
    return model.score(grid).select("height", F.col("predicted_label").alias("predicted_shape"))


def _rules(spark: SparkSession, model: TreeModel, indicators: bool = False) -> DataFrame:
    # A one-hot slot is a two-category feature to the tree: 0 (absent) or 1 (present).
    labels = {f: ["0", "1"] for f in model.spec.continuous} if indicators else None
    described, paths = explain.tree_tables(spark, model, labels)
    return explain.leaf_rules(described, paths)


def shape_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Decision rules on height of the random-split shape tree."""
    model, _ = _height_model(spark, folder, stratified=False)
    return _rules(spark, model).select("rule", "depth", "prediction", "train_rows")


# ---------------------------------------------------------------- one-hot tree

def _one_hot_model(spark: SparkSession, folder: str) -> tuple[TreeModel, DataFrame]:
    key = (*input_state(spark, folder, "furniture_pieces"), "one_hot")
    rows = split_pieces(spark, folder).where(F.col("hand_rest").isNotNull())
    if key not in _FITTED:
        train = rows.where(F.col("split") == "train").select("piece_id", "hand_rest", "shape")
        train = deal_by_key(train, "piece_id").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            indexer = StringIndexer(inputCol="hand_rest", outputCol="hand_rest__idx", handleInvalid="keep").fit(train)
            encoder = OneHotEncoder(inputCols=["hand_rest__idx"], outputCols=["hand_rest__vec"], dropLast=True).fit(indexer.transform(train))
            labeler = StringIndexer(inputCol="shape", outputCol="indexedLabel").fit(train)
            stages = PipelineModel([indexer, encoder, labeler, VectorAssembler(inputCols=["hand_rest__vec"], outputCol="features")])
            data = stages.transform(train).select("features", "indexedLabel")
            clf = DecisionTreeClassifier(labelCol="indexedLabel", featuresCol="features", leafCol="leaf", maxDepth=5, maxBins=32, seed=1).fit(data)
        finally:
            train.unpersist()
        values = list(indexer.labelsArray[0])
        slots = [f"hand_rest={v}" for v in values]
        spec = FeatureSpec(label="shape", continuous=tuple(slots))
        _FITTED[key] = TreeModel(spec, feat.relax_label_indexer(stages), clf, list(labeler.labelsArray[0]))
    return _FITTED[key], rows


def shape_tree_one_hot_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Shape from the one-hot hand rest with a depth-5 tree on the per-shape split; test predictions.

    Writes the test error and the decision rules under ``out``.
    """
    model, rows = _one_hot_model(spark, folder)
    scored = model.score(rows.where(F.col("split") == "test"))
    predictions = scored.select("piece_id", "hand_rest", "shape", F.col("predicted_label").alias("predicted_shape"))
    _write_shape_reports(predictions, _rules(spark, model, indicators=True), out or fresh_path(spark, "shape-tree-one-hot"))
    return predictions


def shape_tree_one_hot_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Decision rules of the one-hot tree; each slot is named hand_rest=<value>."""
    model, _ = _one_hot_model(spark, folder)
    return _rules(spark, model, indicators=True).select("rule", "depth", "prediction", "train_rows")

