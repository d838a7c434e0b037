"""Accuracy, confusion counts and prediction filters.

Accuracy and the confusion matrix come from one grouped count over
(actual, predicted): the scored table is scanned once, the shuffle carries
at most k*k partial counts per task, and the zero-filled matrix is a join
against the k*k label pairs, a table whose size is fixed by the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def accuracy(df: DataFrame, label: str, prediction: str, count_name: str = "test_records") -> DataFrame:
    """One row: rows scored, correct, accuracy and test_error (null on empty input)."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    agg = df.agg(F.count(F.lit(1)).alias(count_name), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col(count_name))
    return agg.select(count_name, "correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


def confusion_counts(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence,
    names: tuple[str, str] = ("actual", "predicted"),
    value_type: T.DataType = T.StringType(),
) -> DataFrame:
    """(actual, predicted, n) for every pair of ``classes``, never transposed, zero-filled."""
    spark = df.sparkSession
    a, p = names
    counts = df.groupBy(F.col(actual).alias(a), F.col(predicted).alias(p)).agg(F.count(F.lit(1)).alias("n"))
    schema = T.StructType([T.StructField(a, value_type), T.StructField(p, value_type)])
    pairs = spark.createDataFrame([(x, y) for x in classes for y in classes], schema)
    return (
        F.broadcast(pairs)
        .join(counts, [a, p], "left")
        .select(a, p, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def misclassified_rows(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.where(F.col(label) != F.col(prediction))


def correct_rows(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.where(F.col(label) == F.col(prediction))


def align_predictions(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join of two models' predictions on a real key.

    Prefer scoring both models on one table (``TreeModel.score`` with a
    prefix); use this when the predictions were produced separately.
    """
    return left.join(right, [key] if isinstance(key, str) else list(key), "left")
