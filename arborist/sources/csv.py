"""Delimited text: files with or without a header, and text already in a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_headerless_csv(spark: SparkSession, path: str | list[str], n_fields: int, sep: str = ",", origin: bool = False) -> DataFrame:
    """Read headerless delimited files as all-string ``_c0.._c{n-1}`` columns.

    Values are kept exactly as written: leading and trailing spaces stay, and
    quotes are ordinary characters, so a field never spans a separator. Lines
    of spaces only are skipped. A line with too few fields has nulls at its
    end, one with too many loses the rest; with ``origin``, the columns
    ``file``, ``line`` (the whole text) and ``pieces`` (how many fields it
    really has) show where a broken row came from and what it said.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line").where(F.trim("line") != "")
    found = [F.col("_metadata.file_path").alias("file"), "line", piece_count("line", sep).alias("pieces")] if origin else []
    return lines.select(*found, *split_delimited("line", n_fields, sep))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files with a header line and inferred column types.

    Inference costs one extra pass over the files; use it for extracts whose
    types are not known in advance. Empty cells become nulls.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write a table as delimited text with one header line per file; nulls as empty cells."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def split_delimited(line: Column | str, n_fields: int, sep: str = ",") -> list[Column]:
    """Cut a text column at every separator into ``n_fields`` string columns.

    Missing pieces are null and pieces beyond ``n_fields`` are dropped; there is
    no quoting or escaping, and spaces are kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    pieces = F.split(line, _regex_literal(sep), -1)
    return [F.get(pieces, i).alias(f"_c{i}") for i in range(n_fields)]


def piece_count(line: Column | str, sep: str = ",") -> Column:
    """Number of separator-delimited pieces of a text column (empty text is one piece)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(line, _regex_literal(sep), -1))


def _regex_literal(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
