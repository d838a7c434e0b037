"""Where jobs keep models, stream checkpoints and written tables.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a cluster). A local session without that setting gets a
fresh temporary folder, so tests and single-machine runs work unchanged; a
cluster session without it is refused rather than writing to one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; models, stream "
            "checkpoints and job outputs are written there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arborist-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/arborist/{kind}-{uuid.uuid4().hex}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back, for tables that several steps read."""
    path = fresh_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
