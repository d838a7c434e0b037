"""Reproducible train/test splits.

A row's side is a pure function of (seed, key) through ``unit_hash``, so the
split is a filter: no shuffle, no dependence on partitioning or row order,
and test = not train exactly, with no row lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.functions.columns import unit_hash


def hash_split_flag(key: str, fraction: float, seed: int = 100) -> Column:
    """True for the train side: unit_hash(key) < fraction."""
    return unit_hash(key, seed) < F.lit(fraction)


def hash_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 100, column: str = "split") -> DataFrame:
    """Add ``split`` = 'train' or 'test'; about ``fraction`` of keys go to train."""
    return df.withColumn(column, F.when(hash_split_flag(key, fraction, seed), "train").otherwise("test"))


def stratified_split(
    df: DataFrame,
    key: str,
    stratum: str,
    fractions: Mapping,
    seed: int = 100,
    column: str = "split",
) -> DataFrame:
    """Per-class sampling: a row is train when unit_hash(key) < fractions[class].

    A class missing from ``fractions`` has fraction 0, so all of it is test.
    The fraction lookup is a literal CASE expression, so nothing is joined.
    """
    frac = F.lit(0.0)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(frac)
    return df.withColumn(column, F.when(unit_hash(key, seed) < frac, "train").otherwise("test"))


def stratified_sample(df: DataFrame, key: str, stratum: str, fractions: Mapping, seed: int = 100) -> DataFrame:
    """The sampled rows alone: each class kept with its fraction (by hash of the key), unlisted classes dropped.

    Sizes are not exact; each row is kept independently of the others.
    """
    frac = F.lit(0.0)
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(frac)
    return df.where(unit_hash(key, seed) < frac)


def random_split(df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None) -> list[DataFrame]:
    """Split by weights. With a key the split is reproducible by hash; without one
    it falls back to ``randomSplit``, which depends on partitioning."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = unit_hash(key, seed)
    parts, lo = [], 0.0
    for w in weights:
        hi = lo + w / total
        parts.append(df.where((u >= lo) & (u < hi)) if hi < 1.0 else df.where(u >= lo))
        lo = hi
    return parts


def except_remainder(all_rows: DataFrame, train_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``columns`` in ``all_rows`` that never occur in ``train_rows``
    (SQL EXCEPT DISTINCT, nulls equal): the remainder the classic sample-then-except
    recipe produces. It drops every copy of a sampled row and repeats none."""
    return all_rows.select(*columns).subtract(train_rows.select(*columns))
