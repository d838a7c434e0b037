"""Choosing between tree models by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.columns import unit_hash
from arborist.operators import features as feat
from arborist.operators.models import TreeModel, class_probability, fit_forest, fit_tree
from arborist.operators.prepare import deal_by_key
from arborist.operators.ranking import area_under_curve
from arborist.session import written
from arborist.spec import FeatureSpec

#: Fits that run side by side. Each small one leaves most of a cluster idle.
PARALLEL_FITS = 4


@dataclass(frozen=True)
class Candidate:
    """Settings to compare: a single tree, or a forest if there are several."""

    max_depth: int
    trees: int = 1
    max_bins: int = 32

    def estimator(self, max_bins: int) -> DecisionTreeClassifier | RandomForestClassifier:
        shared = {"labelCol": "indexedLabel", "maxDepth": self.max_depth, "maxBins": max_bins, "seed": 1}
        if self.trees == 1:
            return DecisionTreeClassifier(**shared)
        return RandomForestClassifier(numTrees=self.trees, maxMemoryInMB=1024, cacheNodeIds=True, **shared)

    def fit(self, train: DataFrame, spec: FeatureSpec, key: str) -> TreeModel:
        """The model to use, fitted on all of ``train``."""
        if self.trees == 1:
            return fit_tree(train, spec, max_depth=self.max_depth, max_bins=self.max_bins, key=key)
        return fit_forest(train, spec, num_trees=self.trees, max_depth=self.max_depth, max_bins=self.max_bins, key=key)


def held_out_scores(
    train: DataFrame, spec: FeatureSpec, candidates: Sequence[Candidate], positive: str, key: str, folds: int = 5, seed: int = 7
) -> DataFrame:
    """Every row scored by each candidate that was fitted without the row's fold.

    A row's fold is fixed by its key. Returns (candidate, fold, actual, score):
    the candidate's position, whether the label is ``positive``, and its
    predicted probability. The dictionaries are fitted once, on all rows, and
    the encoded rows are kept for all fits.
    """
    stages = feat.featurizer(spec, train)
    at = feat.index_of(feat.label_values(stages), positive)
    bins = [feat.bins_needed(feat.category_labels(stages), c.max_bins) for c in candidates]
    fold = F.floor(unit_hash(key, seed) * folds).cast("int").alias("fold")
    rows = deal_by_key(stages.transform(train).select(key, fold, "features", "indexedLabel"), key)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(task: tuple[int, int]):
        k, own = task
        model = candidates[own].estimator(bins[own]).fit(rows.where(F.col("fold") != k))
        return model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"p{own}")

    try:
        # The first pass fills the cache; after it, only folds that have rows are fitted.
        present = sorted(r[0] for r in rows.groupBy("fold").count().collect())
        tasks = [(k, own) for k in present for own in range(len(candidates))]
        with ThreadPool(PARALLEL_FITS) as pool:
            models = dict(zip(tasks, pool.map(inheritable_thread_target(train.sparkSession)(fit), tasks)))
        scored = None
        for k in present:
            part = rows.where(F.col("fold") == k)
            for own in range(len(candidates)):
                part = models[k, own].transform(part)
            scores = [F.struct(F.lit(own).alias("candidate"), class_probability(f"p{own}", at).alias("score")) for own in range(len(candidates))]
            actual = F.lit(False) if at is None else F.col("indexedLabel") == at
            part = part.select("fold", actual.alias("actual"), F.inline(F.array(*scores)))
            scored = part if scored is None else scored.unionByName(part)
        return written(scored, "held-out-scores")
    finally:
        rows.unpersist()


def mean_auc(scores: DataFrame) -> DataFrame:
    """Mean area under the curve per candidate, from ``held_out_scores``; folds that lack a class are left out."""
    folds = area_under_curve(scores, "score", F.col("actual"), ["candidate", "fold"])
    return folds.groupBy("candidate").agg(F.avg("auc").alias("mean_auc"))
