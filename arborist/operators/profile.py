"""Counts, dictionaries and summaries of fields.

Wide-to-long reshaping uses ``explode`` over an array of (field, value)
structs directly before a grouped count, so the partial aggregation in the
same stage shrinks the data before any shuffle; a value held by most rows
(a skewed category) costs one partial-aggregate entry per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_fields(df: DataFrame, fields: Sequence[str] | Mapping[str, str], keep: Sequence[str] = (), value_type: str = "string") -> DataFrame:
    """One row per (input row, field): columns ``keep..., field, value``.

    ``fields`` may map an output field name to the input column that feeds it.
    """
    mapping = dict(fields) if isinstance(fields, Mapping) else {f: f for f in fields}
    items = [
        F.struct(F.lit(name).alias("field"), F.col(src).cast(value_type).alias("value"))
        for name, src in mapping.items()
    ]
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, "_kv.field", "_kv.value")


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per value of one column, ordered by value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).orderBy(column)


def field_value_counts(df: DataFrame, fields: Sequence[str] | Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., field, value, n) for every field, nulls counted as a value."""
    return long_fields(df, fields, keep).groupBy(*keep, "field", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, value, position): sorted distinct non-null values, numbered from 1 per field.

    Ordering is by code point (binary collation). The window partitions by
    field, and each partition holds only that field's distinct values.
    """
    vals = long_fields(df, fields).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("field").orderBy(F.col("value").cast("binary"))
    return vals.select("field", "value", F.row_number().over(w).cast("int").alias("position"))


def index_dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, value, idx, n): 0 for the most frequent value, ties by value in code point order.

    This is the order ``StringIndexer(stringOrderType='frequencyDesc')`` fits.
    """
    counts = field_value_counts(df, fields).where(F.col("value").isNotNull())
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("value").cast("binary"))
    return counts.select("field", "value", (F.row_number().over(w) - 1).cast("double").alias("idx"), "n")


def rate_by_value(df: DataFrame, fields: Sequence[str], hit: Column, hit_name: str = "high") -> DataFrame:
    """(field, value, n, hit_name, hit_name_share) for every field value."""
    flagged = df.withColumn("_hit", hit.cast("long"))
    long = long_fields(flagged, fields, keep=["_hit"])
    agg = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("_hit").alias(hit_name))
    return agg.withColumn(f"{hit_name}_share", F.col(hit_name) / F.col("n"))


def numeric_summary(df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., field, n, mean, min_value, max_value, stddev) over non-null values; sample stddev."""
    long = long_fields(df, fields, keep=list(by), value_type="double").where(F.col("value").isNotNull())
    return long.groupBy(*by, "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("stddev"),
    )


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, n, share) where share is n over the rows of its ``by`` group."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("n") / total)


def group_mean(df: DataFrame, by: str | Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Mean of a column per group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.avg(column).alias(name or f"mean_{column}"))


def global_mean(df: DataFrame, column: str, name: str = "mean") -> DataFrame:
    """One-row mean of a column."""
    return df.agg(F.avg(column).alias(name))


def sum_squared_error(df: DataFrame, x: str, y, name: str = "sse") -> DataFrame:
    """One-row sum of (x - y)^2; ``y`` is a column name or a number."""
    other = F.col(y) if isinstance(y, str) else F.lit(y)
    d = F.col(x) - other
    return df.agg(F.sum(d * d).alias(name))


def approx_distinct(df: DataFrame, fields: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """(field, approx_distinct): HyperLogLog sketch estimates of distinct non-null values per field.

    One pass; each task keeps one fixed-size, mergeable sketch per field
    (2^lg_config_k buckets, about 0.8% relative error at 14), so the shuffle
    carries sketches, never values. Numbers enter the sketch as text, with
    -0.0 folded into 0.0, so equal numbers count once.
    """
    def as_key(f):
        dtype = df.schema[f].dataType.simpleString()
        col = F.col(f)
        if dtype in ("double", "float"):
            col = (col + F.lit(0.0)).cast("string")
        elif dtype not in ("string", "int", "bigint", "binary"):
            col = col.cast("string")
        return col

    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(as_key(f), lg_config_k)).alias(f"_{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(f).alias("field"), F.col(f"_{i}").alias("approx_distinct")) for i, f in enumerate(fields)]
    return wide.select(F.explode(F.array(*items)).alias("_r")).select("_r.field", "_r.approx_distinct")
