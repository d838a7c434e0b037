"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arborist.session import fresh_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Names of the folders that this process wrote.
_written: set[str] = set()


def stored(table: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Lost executors then cost no earlier step, and Parquet takes a fraction of
    the space of a checkpoint's rows. Once the table is written, nothing needs
    the shuffle files behind it, so Spark deletes them.
    """
    spark = table.sparkSession
    path = fresh_path(spark, kind)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    _written.add(path.rsplit("/", 1)[1])
    return spark.read.schema(table.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table from `stored` that nothing reads any more.

    Only what was written from it may be used afterwards.
    """
    spark = table.sparkSession
    folders = {file.rsplit("/", 1)[0] for file in table.inputFiles()}
    for folder in folders:
        if folder.rsplit("/", 1)[1] not in _written:
            raise ValueError(f"not written here: {folder}")
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
