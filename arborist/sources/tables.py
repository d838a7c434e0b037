"""Small literal tables, generated grids and cached tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from literal rows with a DDL string or StructType; may be empty or hold nulls."""
    return spark.createDataFrame(list(rows), schema)


def range_grid(spark: SparkSession, start: int, end: int, name: str) -> DataFrame:
    """The values start..end-1 as one double column, generated on the executors."""
    return spark.range(start, end).select(F.col("id").cast("double").alias(name))


def cached(df: DataFrame) -> DataFrame:
    """Keep a table for repeated passes; spills to disk rather than failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def input_state(spark: SparkSession, folder: str, table: str) -> tuple:
    """What identifies a table's present content: application, path, and number, size and time of its files.

    Only file listings are read. Results kept under this key are made anew when data is added.
    """
    path = f"{folder}/{table}.parquet"
    files = spark.read.format("binaryFile").load(path)
    state = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.sum(F.hash("path"))).first()
    return spark.sparkContext.applicationId, path, *state
