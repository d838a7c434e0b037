"""Stream tables: bounded storage, replays, restarts and the status of clients."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arborist.plans import census
from arborist.streaming import census as census_stream
from arborist.streaming.tables import SLOTS, next_version, read_version, replacing


def test_versions_replace_rows_and_stay_few(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch in range(SLOTS + 3):
        rows = spark.createDataFrame([("same", batch), (f"k{batch}", batch)], "k string, v int")
        next_version(spark, path, batch, replacing(rows, ["k"]))
        # A replay of the batch, here with other rows, changes nothing.
        next_version(spark, path, batch, replacing(rows.withColumn("v", F.lit(-1)), ["k"]))
    expected = {f"k{b}": b for b in range(SLOTS + 3)} | {"same": SLOTS + 2}
    assert {r.k: r.v for r in read_version(spark, path).collect()} == expected
    assert len(os.listdir(path)) == SLOTS


def test_readers_see_no_unfinished_version(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch in range(2):
        next_version(spark, path, batch, replacing(spark.createDataFrame([("a", batch)], "k string, v int"), ["k"]))
    os.remove(os.path.join(path, "slot=1", "_SUCCESS"))
    assert read_version(spark, path).first().v == 0


@pytest.fixture(scope="module")
def delivered(spark, tiny, tmp_path_factory):
    """Requests in four files, the latest first, each with some requests of the one before again."""
    requests = spark.read.parquet(os.path.join(tiny, "census_requests.parquet")).distinct()
    folder = str(tmp_path_factory.mktemp("requests"))
    parts = [requests.where(F.pmod("request_id", F.lit(5)).isin(k, k + 1)).coalesce(1) for k in range(4)]
    return folder, [p.orderBy(F.desc("requested_at")) for p in parts], requests


def test_a_restarted_stream_goes_on_where_it_stopped(spark, tiny, tmp_path, delivered):
    folder, parts, requests = delivered
    out, model, book = str(tmp_path / "out"), census.fitted(spark, tiny).model, census.read_codebook(spark, tiny)
    for part in parts:
        part.write.mode("append").parquet(folder)
        # Each start is a new query on the old checkpoint, as after a stop.
        census_stream._run(census_stream.start_client_status(spark, folder, model, book, out))
        census_stream._run(census_stream.start_hourly_volume(spark, folder, f"{out}/hourly"))
    labels = {r.request_id: r.predicted_label for r in census.census_requests_scoring(spark, tiny).collect()}
    by_client = {}
    for r in requests.collect():
        by_client.setdefault(r.client, []).append(r)
    expected = {}
    for client, rows in by_client.items():
        last = max(rows, key=lambda r: (r.requested_at, r.request_id))
        rejected = sum(r.request_id not in labels for r in rows)
        expected[client] = (len(rows), rejected, last.requested_at, last.request_id, labels.get(last.request_id))
    assert {r.client: tuple(r)[1:] for r in census_stream.read_client_status(spark, out).collect()} == expected
    assert len(os.listdir(f"{out}/status")) <= SLOTS
    hours = requests.groupBy("client", F.date_trunc("hour", "requested_at").alias("window_start")).agg(F.count("*").alias("requests"))
    assert sorted(map(tuple, census_stream.read_hourly_volume(spark, f"{out}/hourly").collect())) == sorted(map(tuple, hours.collect()))
    assert sum(r.requests for r in census_stream.stream_client_status(spark, tiny).collect()) == requests.count()


def test_restarted_class_counts(spark, tiny, tmp_path):
    lines = spark.read.parquet(os.path.join(tiny, "census_lines.parquet"))
    folder, out, book = str(tmp_path / "in"), str(tmp_path / "out"), census.read_codebook(spark, tiny)
    for k in range(2):
        lines.where(F.pmod("line_id", F.lit(3)) >= k).write.mode("append").parquet(folder)
        if k == 0:
            census_stream._run(census_stream.start_class_counts(spark, folder, book, out))
    census_stream._run(census_stream.start_class_counts(spark, folder, book, out))
    found = {(r.batch, r.label): r.n for r in census_stream.read_class_counts(spark, out).collect()}
    assert found == {(r.batch, r.label): r.n for r in census.census_class_balance(spark, tiny).collect()}
