"""Loading the income survey from its headerless delimited files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.plans.census import N_FIELDS, Codebook, clean_records
from arborist.sources.csv import read_headerless_csv

#: Why a line is no valid record, in the order in which it is checked.
REASONS = ("note", "field_count", "bad_number", "bad_label")


def ingest_survey_files(spark: SparkSession, extracts: Mapping[str, str], book: Codebook, out: str) -> DataFrame:
    """Clean the lines of each extract's files and report how many are valid records.

    ``extracts`` maps a name, such as train or test, to the files' path. Every
    line is written once, to ``out/lines``, with its file and typed fields;
    those that are not ``valid`` keep their text and have a reason. Returns a row per extract: batch, files, lines,
    records and a count per reason. Extracts without any lines have no row.
    """
    read = [
        read_headerless_csv(spark, path, N_FIELDS, origin=True).withColumn("batch", F.lit(batch))
        for batch, path in extracts.items()
    ]
    lines = clean_records(reduce(DataFrame.unionByName, read), book)
    # The text of a valid record says no more than its fields.
    lines = lines.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    lines.write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines").groupBy("batch").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("lines"), F.count_if("valid").alias("records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )
