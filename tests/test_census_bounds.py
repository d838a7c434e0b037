"""Rows that a task of the census queries holds stay few, however many lines one file has."""

from __future__ import annotations

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.operators import prepare
from arborist.plans import census

NUMBERS = ("age", "fnlwgt", "education-num", "capital-gain", "capital-loss", "hours-per-week")
NAMES = (
    "age", "workclass", "fnlwgt", "education", "education-num", "marital-status", "occupation", "relationship",
    "race", "sex", "capital-gain", "capital-loss", "hours-per-week", "native-country", "label",
)


@pytest.fixture
def folder(spark, tmp_path, monkeypatch) -> str:
    """1,000 made-up survey lines and as many requests, each in one file, with small bounds for a task."""
    monkeypatch.setattr(prepare, "GATHERED_ROWS", 20)
    monkeypatch.setattr(prepare, "DEALT_ROWS", 20)
    kinds = ["continuous" if n in NUMBERS else "label" if n == "label" else "categorical" for n in NAMES]
    fields = spark.createDataFrame(list(zip(range(15), NAMES, kinds)), "position int, name string, kind string")
    values = [(F.col("id") % 60 if n in NUMBERS else F.concat(F.lit("v"), F.col("id") % 3)).cast("string") for n in NAMES[:-1]]
    label = F.when(F.col("id") % 3 == 0, ">40K").otherwise("<=40K")
    rows = spark.range(1000).coalesce(1)
    lines = rows.select(
        F.col("id").alias("line_id"), F.lit("train").alias("batch"), F.lit("f").alias("file"), F.col("id").alias("line_no"),
        F.current_timestamp().alias("loaded_at"), F.concat_ws(",", *values, label).alias("line"),
    )
    asked = [v.alias(census.request_column(n)) for n, v in zip(NAMES, values)]
    times = [F.current_timestamp().alias(c) for c in ("requested_at", "received_at")]
    requests = rows.select(F.col("id").alias("request_id"), F.lit("c").alias("client"), *times, *asked)
    for name, table in (("fields", fields), ("lines", lines), ("requests", requests)):
        table.write.parquet(f"{tmp_path}/census_{name}.parquet")
    return str(tmp_path)


def held(table: DataFrame, place: Column | None = None) -> list[int]:
    """How many rows each task or file has."""
    return [r["count"] for r in table.groupBy((F.spark_partition_id() if place is None else place).alias("place")).count().collect()]


def test_lines_are_parsed_few_to_a_task(spark, folder):
    rows = held(census.parse_census_lines(spark, folder))
    assert sum(rows) == 1000 and max(rows) < 60


def test_records_are_cleaned_few_to_a_task(spark, folder):
    """Each task writes one file."""
    assert sum(r.n for r in census.age_value_counts(spark, folder).collect()) == 1000
    rows = held(census.census_records(spark, folder), F.input_file_name())
    assert sum(rows) == 1000 and max(rows) < 60


def test_requests_are_scored_few_to_a_task(spark, folder):
    rows = held(census.census_notebook_new_record(spark, folder))
    assert sum(rows) == 1000 and max(rows) < 60


def test_records_are_sorted_for_a_fit_few_to_a_task(spark, folder):
    rows = held(prepare.deal_by_key(census.valid_records(spark, folder), "line_id"))
    assert sum(rows) == 1000 and max(rows) < 60
    assert sum(r.n for r in census.census_tree_confusion(spark, folder).collect()) == 0  # there are no test records
