"""Python workers find the library whatever folder the tests run in."""

import os

import pytest


@pytest.fixture(autouse=True)
def importable(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture
def corpus(spark):
    """Build a documents table from (doc_id, text) with columns that operators should ignore."""

    def build(rows):
        rows = [(i, t, "kept?", 7) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, start long").repartition(3)

    return build
