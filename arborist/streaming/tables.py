"""Tables that a stream keeps up to date, one row per key.

Every micro-batch writes the whole table anew into the next of a few slots.
A slot counts once its write is complete, so readers switch from one version
to the next at once, and the oldest slot is overwritten, so storage stays
bounded however long the stream runs. A micro-batch that is replayed after a
failure finds its version in place and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whoever reads a version has until two more are written.
SLOTS = 3
BATCH_COLUMN = "micro_batch"


def _latest(spark: SparkSession, path: str) -> tuple[int | None, int | None]:
    """Slot and micro-batch of the newest complete version."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/slot=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    slots = [str(status.getPath().getParent()) for status in found]
    if not slots:
        return None, None
    versions = spark.read.option("basePath", path).parquet(*slots)
    return tuple(versions.agg(F.max_by("slot", BATCH_COLUMN), F.max(BATCH_COLUMN)).first())


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table."""
    slot, _ = _latest(spark, path)
    return spark.read.parquet(f"{path}/slot={slot or 0}").drop(BATCH_COLUMN)


def next_version(spark: SparkSession, path: str, batch_id: int, update: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write what ``update`` makes of the newest version (None before the first), unless this batch already did."""
    slot, version = _latest(spark, path)
    if version is not None and version >= batch_id:
        return
    table = update(None if version is None else read_version(spark, path))
    target = 0 if slot is None else (slot + 1) % SLOTS
    table.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/slot={target}")


def replacing(updates: DataFrame, keys: Sequence[str]) -> Callable[[DataFrame | None], DataFrame]:
    """An update that puts the given rows in place of those with the same keys, which are never null."""

    def update(table: DataFrame | None) -> DataFrame:
        if table is None:
            return updates
        return table.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)

    return update
