"""Turning a model's scores into chances that hold: of the rows given 0.7, about 70 in 100 are positive."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.operators.ranking import score_counts


def fit_correction(scored: DataFrame, score: str, positive: Column) -> IsotonicRegressionModel | None:
    """The never falling function of the score with the least squared error against ``positive``; None without rows.

    Rows must be others than those that fitted the model, whose scores are too
    sure. They are counted per distinct score first, which gives the same function.
    """
    rows = F.col("hits") + F.col("misses")
    points = score_counts(scored, score, positive).select(
        F.col(score).alias("score"), (F.col("hits") / rows).alias("share"), rows.cast("double").alias("rows")
    )
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows").fit(points)


def corrected(scored: DataFrame, score: str, correction: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated``: the corrected score, or the score itself where there is no correction."""
    if correction is None:
        return scored.withColumn("calibrated", F.col(score))
    return correction.setFeaturesCol(score).setPredictionCol("calibrated").transform(scored)
