"""Structured Streaming jobs over survey lines and scoring requests.

All jobs keep their progress and state in a checkpoint folder. Counts and the
status of clients are tables with a row per key, of which each micro-batch
writes a new version (see ``streaming.tables``). Predictions are appended, in
one folder per micro-batch that a replay overwrites. Restarting a stopped job
resumes from the checkpoint with nothing lost or counted twice.

State: every line_id or request_id ever seen, and the counts themselves.
Files may arrive in any order and copies any time later, so there is no
watermark that could drop them. The state lives in RocksDB, on the executors'
disks, not in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arborist.operators.models import TreeModel
from arborist.plans import census
from arborist.session import fresh_path
from arborist.streaming.tables import BATCH_COLUMN, next_version, read_version, replacing

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A parquet file stream; the schema is taken from the files' footers."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- class counts

def start_class_counts(spark: SparkSession, source: str, book: census.Codebook, out: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Running valid-record counts per (batch, label), each line_id counted once."""
    lines = _stream(spark, source, max_files)
    once = census.clean_records(census.parse_lines(lines), book).drop("line").dropDuplicates(["line_id"])
    recs = once.where("valid")
    counts = recs.groupBy("batch", F.col(book.label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: next_version(spark, f"{out}/counts", batch_id, replacing(df, ["batch", "label"])))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_class_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, f"{out}/counts")


def stream_census_class_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the class-count stream over the survey lines to the end and return the final counts."""
    out = out or fresh_path(spark, "stream-class-counts")
    book = census.read_codebook(spark, folder)
    _run(start_class_counts(spark, f"{folder}/census_line[s].parquet", book, out))
    return read_class_counts(spark, out)


# ---------------------------------------------------------------- request scoring

def start_request_scoring(spark: SparkSession, source: str, model: TreeModel, book: census.Codebook, out: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Score requests as they arrive with an already fitted model, each request once.

    Predictions go to ``out/predictions``, unscorable requests with their
    reason to ``out/rejected``.
    """
    once = _stream(spark, source, max_files).dropDuplicates(["request_id"])
    records = census.request_records(once, book)

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        ok = census.scorable(df, model.spec)
        _write_batch(census.score_requests(model, df.where(ok)), f"{out}/predictions", batch_id)
        rejected = df.where(~ok).select("request_id", "client", census.rejection_reason(model.spec).alias("reason"))
        _write_batch(rejected, f"{out}/rejected", batch_id)
        df.unpersist()

    writer = records.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/predictions").drop(BATCH_COLUMN)


def stream_census_requests_scoring(spark: SparkSession, folder: str, out: str | None = None,
                                   model_path: str | None = None) -> DataFrame:
    """Load the saved census tree once (fitting and saving it when no path is given),
    stream the requests through it and return the predictions."""
    out = out or fresh_path(spark, "stream-scoring")
    model = census.load_or_fit_tree(spark, folder, model_path, f"{out}/model")
    book = census.read_codebook(spark, folder)
    _run(start_request_scoring(spark, f"{folder}/census_request[s].parquet", model, book, out))
    return read_predictions(spark, out)


# ---------------------------------------------------------------- hourly volume

def start_hourly_volume(spark: SparkSession, source: str, out: str,
                        available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Distinct requests per client and UTC hour of request time, late arrivals included."""
    once = _stream(spark, source, max_files).dropDuplicates(["request_id"])
    counts = once.groupBy("client", F.window("requested_at", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))
    counts = counts.select("client", F.col("window.start").alias("window_start"), "requests")
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(lambda df, batch_id: next_version(spark, f"{out}/volume", batch_id, replacing(df, ["client", "window_start"])))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, f"{out}/volume")


def stream_request_volume_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the hourly-volume stream over the requests to the end and return the counts."""
    out = out or fresh_path(spark, "stream-hourly")
    _run(start_hourly_volume(spark, f"{folder}/census_request[s].parquet", out))
    return read_hourly_volume(spark, out)


# ---------------------------------------------------------------- client status

def status_of(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Per client: requests, rejects, and the latest request with its predicted income band, null if rejected."""
    usable = census.scorable(requests, model.spec)
    keep = ["client", "requested_at", "request_id"]
    scored = model.score(requests.where(usable)).select(*keep, "predicted_label", F.lit(0).cast("long").alias("rejected"))
    others = requests.where(~usable).select(*keep, F.lit(None).cast("string").alias("predicted_label"), F.lit(1).cast("long").alias("rejected"))
    return _latest_status(scored.unionByName(others).select(
        "client", F.lit(1).cast("long").alias("requests"), "rejected", F.col("requested_at").alias("last_requested_at"),
        F.col("request_id").alias("last_request_id"), F.col("predicted_label").alias("last_predicted_label"),
    ))


def _latest_status(parts: DataFrame) -> DataFrame:
    last = ["last_requested_at", "last_request_id", "last_predicted_label"]
    summed = parts.groupBy("client").agg(
        F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected"), F.max(F.struct(*last)).alias("last")
    )
    return summed.select("client", "requests", "rejected", "last.*")


def start_client_status(spark: SparkSession, source: str, model: TreeModel, book: census.Codebook, out: str,
                        available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep one row per calling application: its volume, its rejects and its latest request."""
    records = census.request_records(_stream(spark, source, max_files).dropDuplicates(["request_id"]), book)

    def write(df: DataFrame, batch_id: int) -> None:
        new = status_of(df, model)
        next_version(spark, f"{out}/status", batch_id, lambda old: new if old is None else _latest_status(old.unionByName(new)))

    writer = records.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_client_status(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, f"{out}/status")


def stream_client_status(spark: SparkSession, folder: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Stream the requests to the end and return the status of every client.

    A late request always counts, but becomes a client's latest only if it was made last.
    """
    out = out or fresh_path(spark, "stream-client-status")
    model = census.load_or_fit_tree(spark, folder, model_path, f"{out}/model")
    book = census.read_codebook(spark, folder)
    _run(start_client_status(spark, f"{folder}/census_request[s].parquet", model, book, out))
    return read_client_status(spark, out)
