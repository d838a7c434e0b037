"""Training and scoring of trees and forests.

A fitted model is a ``TreeModel``: the feature stages, the classifier and the
label dictionary. Scoring is ``PipelineModel.transform``, pure projections
with the model shipped to the tasks, so a scored table streams through
whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import features as feat
from arborist.operators.prepare import deal_by_key
from arborist.spec import FeatureSpec


@dataclass
class TreeModel:
    """A fitted classifier with the stages that feed it and its label dictionary."""

    spec: FeatureSpec
    stages: PipelineModel
    classifier: object
    labels: list[str]

    @property
    def is_forest(self) -> bool:
        return hasattr(self.classifier, "trees")

    @property
    def category_labels(self) -> dict[str, list[str]]:
        return feat.category_labels(self.stages)

    def featurize(self, df: DataFrame) -> DataFrame:
        return self.stages.transform(df)

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Append features, rawPrediction, probability, prediction, leaf and predicted_label.

        With a ``prefix`` only the input columns and the model's renamed outputs
        are kept, so that a second model can score the same rows.
        """
        out = feat.decoder(self.labels).transform(self.classifier.transform(self.featurize(df)))
        if not prefix:
            return out
        outputs = ("rawPrediction", "probability", "prediction", "leaf", "predicted_label")
        return out.select(
            *[F.col(c) for c in df.columns],
            *[F.col(c).alias(f"{prefix}{c}") for c in outputs if c in out.columns],
        )

    def class_index(self, label: str) -> int | None:
        return feat.index_of(self.labels, label)

    def save(self, path: str) -> None:
        """Write the feature stages, the classifier and the spec under ``path`` (shared storage)."""
        PipelineModel(list(self.stages.stages) + [self.classifier]).write().save(f"{path}/pipeline")
        meta = {
            "label": self.spec.label,
            "categorical": list(self.spec.categorical),
            "continuous": list(self.spec.continuous),
            "labels": list(self.labels),
        }
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/meta")


def load_tree_model(spark: SparkSession, path: str) -> TreeModel:
    """A model written by ``TreeModel.save``."""
    pipeline = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    spec = FeatureSpec(meta["label"], tuple(meta["categorical"]), tuple(meta["continuous"]))
    return TreeModel(spec, PipelineModel(pipeline.stages[:-1]), pipeline.stages[-1], list(meta["labels"]))


def _fit_rows(train: DataFrame, spec: FeatureSpec, label_col: str, key: str | None) -> DataFrame:
    """Only the columns a fit reads (features, label), dealt by ``key`` if there is one."""
    needed = list(spec.features) + [c for c in (spec.label, label_col, key) if c and c in train.columns]
    rows = train.select(*dict.fromkeys(needed))
    return deal_by_key(rows, key) if key else rows


def fit_tree(
    train: DataFrame,
    spec: FeatureSpec,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    seed: int = 1,
    handle_invalid: str = "keep",
    stages: PipelineModel | None = None,
    labels: list[str] | None = None,
    label_col: str = "indexedLabel",
    key: str | None = None,
) -> TreeModel:
    """Fit one classification tree; ``max_bins`` grows to fit every categorical feature.

    ``key`` names the rows' unique key; with it the same rows and seed give the
    same tree on any cluster (see ``deal_by_key``).

    The training rows are persisted for the whole fit, so the dictionary fits
    and the tree's passes read them once instead of recomputing their lineage.
    """
    train = _fit_rows(train, spec, label_col, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = stages or feat.featurizer(spec, train, handle_invalid)
        labels = labels or feat.label_values(stages)
        bins = feat.bins_needed(feat.category_labels(stages), max_bins, handle_invalid == "keep")
        label = F.col(label_col)
        if label_col != "indexedLabel":
            label = label.alias("indexedLabel", metadata={"ml_attr": {"type": "nominal", "name": "indexedLabel", "vals": list(labels)}})
        data = stages.transform(train).select("features", label)
        clf = DecisionTreeClassifier(
            labelCol="indexedLabel", featuresCol="features", leafCol="leaf",
            maxDepth=max_depth, maxBins=bins, impurity=impurity, seed=seed,
        ).fit(data)
    finally:
        train.unpersist()
    return TreeModel(spec, feat.relax_label_indexer(stages), clf, labels)


def fit_forest(
    train: DataFrame,
    spec: FeatureSpec,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    seed: int = 1,
    handle_invalid: str = "keep",
    feature_subset: str = "auto",
    memory_mb: int = 1024,
    key: str | None = None,
) -> TreeModel:
    """Fit a bagged forest (bootstrap rows, per-node feature subsets).

    ``memory_mb`` bounds the split statistics gathered per pass; a larger bound
    splits more nodes per pass over the data. Node ids are cached between
    levels so deep trees do not re-walk every tree for every row.

    Bootstrap samples depend on the layout of the input. With ``key``, the rows'
    unique key, the same rows and seed give the same forest on any cluster
    (see ``deal_by_key``); without it, only for the same layout.
    """
    train = _fit_rows(train, spec, "indexedLabel", key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stages = feat.featurizer(spec, train, handle_invalid)
        labels = feat.label_values(stages)
        bins = feat.bins_needed(feat.category_labels(stages), max_bins, handle_invalid == "keep")
        data = stages.transform(train).select("features", "indexedLabel")
        clf = RandomForestClassifier(
            labelCol="indexedLabel", featuresCol="features", leafCol="leaf",
            numTrees=num_trees, maxDepth=max_depth, maxBins=bins, impurity=impurity,
            seed=seed, featureSubsetStrategy=feature_subset, bootstrap=True, subsamplingRate=1.0,
            maxMemoryInMB=memory_mb, cacheNodeIds=True, checkpointInterval=10,
        ).fit(data)
    finally:
        train.unpersist()
    return TreeModel(spec, feat.relax_label_indexer(stages), clf, labels)


def expand_scores(df: DataFrame, n_classes: int, raw: str = "rawPrediction", prob: str = "probability") -> DataFrame:
    """Add rawPrediction0..k-1 and score0..k-1 as plain double columns."""
    r = vector_to_array(F.col(raw))
    p = vector_to_array(F.col(prob))
    cols = [F.get(r, k).alias(f"rawPrediction{k}") for k in range(n_classes)]
    cols += [F.get(p, k).alias(f"score{k}") for k in range(n_classes)]
    return df.select("*", *cols)


def class_probability(prob_col: str, index: int | None):
    """Probability of one class index, 0 when the class is not in the model."""
    if index is None:
        return F.lit(0.0)
    return F.get(vector_to_array(F.col(prob_col)), index)
