"""Column functions and feature specs."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from arborist.functions import plain_decimal, squared_difference, unit_hash, vector_element
from arborist.spec import FeatureSpec


def test_plain_decimal_shortest_plain_text(spark):
    values = [9.5, 24.0, 0.25, 1.0e7, -3.5, 0.0, 7887.0, 1e-4, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal("x")).collect()]
    assert got == ["9.5", "24", "0.25", "10000000", "-3.5", "0", "7887", "0.0001", "123456789.125"]


def test_unit_hash_matches_duckdb_and_is_in_unit_interval(spark):
    ids = [1, 2, 3, 10, 999, 123456789012]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").select(unit_hash("id", 100)).collect()]
    want = [
        duckdb.sql(f"SELECT ('0x' || substr(md5('100:{i}'), 1, 8))::BIGINT / 4294967296.0").fetchall()[0][0] for i in ids
    ]
    assert got == pytest.approx(want, abs=0, rel=1e-15)
    assert all(0.0 <= u < 1.0 for u in got)


def test_vector_element_and_squared_difference(spark):
    df = spark.createDataFrame([(Vectors.dense([0.25, 0.75]), 3.0, 1.0)], ["v", "a", "b"])
    row = df.select(vector_element("v", 1), vector_element("v", 5), squared_difference("a", "b")).first()
    assert row[0] == 0.75 and row[1] is None and row[2] == 4.0


def test_spec_orders_categorical_first_and_removes_by_name():
    spec = FeatureSpec("label", categorical=("workclass", "native-country"), continuous=("age", "capital-gain"))
    assert spec.features == ("workclass", "native-country", "age", "capital-gain")
    smaller = spec.without("native-country")
    assert smaller.slots() == [(0, "workclass", "categorical"), (1, "age", "continuous"), (2, "capital-gain", "continuous")]


def test_spec_rejects_unknown_names_instead_of_shifting_slots():
    spec = FeatureSpec("label", categorical=("a",), continuous=("b",))
    with pytest.raises(ValueError):
        spec.without("not-a-field")
    with pytest.raises(ValueError):
        FeatureSpec("a", categorical=("a",))


def test_label_need_not_be_the_last_column(spark):
    spec = FeatureSpec("shape", continuous=("height",))
    df = spark.createDataFrame([("table", 30.0)], ["shape", "height"])
    assert df.select(*spec.features, spec.label).columns == ["height", "shape"]
    assert F.col(spec.label) is not None


def test_command_line_runner_writes_a_job_result(spark, tiny, tmp_path):
    from arborist.__main__ import main, resolve
    from arborist.plans import order_risk

    assert resolve("order_risk.order_risk_split_counts") is order_risk.order_risk_split_counts
    out = str(tmp_path / "counts")
    main(["order_risk.order_risk_split_counts", tiny, out])
    rows = {r["split"]: r["rows"] for r in spark.read.parquet(out).collect()}
    assert rows == {"train": 1177, "test": 323}


def test_fresh_paths_live_under_the_session_checkpoint_folder(spark):
    from arborist.session import fresh_path, shared_dir

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "model"), fresh_path(spark, "model")
    assert a != b and a.startswith(base + "/arborist/model-") and b.startswith(base + "/arborist/model-")
