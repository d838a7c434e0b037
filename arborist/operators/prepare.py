"""Cleaning and reshaping of raw string tables.

Each function emits a single ``select`` (or one other relational call), so a
chain of them collapses into one projection in the optimised plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.session import written
from arborist.spec import FeatureSpec

#: Most rows that a task gets on average where copies are dropped.
GATHERED_ROWS = 250_000
#: Rows per partition of a fit's input, and the number of partitions that smaller inputs get.
DEALT_ROWS, DEALT_LEAST = 500_000, 24


def ltrim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading spaces (only spaces; tabs and trailing spaces stay) from string columns."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema if f.dataType.simpleString() == "string"}
    return df.select(*[(F.ltrim(F.col(c)).alias(c) if c in targets else F.col(c)) for c in df.columns])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename ``_c0.._c{n-1}`` to the given names; other columns keep theirs."""
    mapping = {f"_c{i}": n for i, n in enumerate(names)}
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def cast_continuous(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast text columns to double; text that is not a number becomes null instead of failing."""
    targets = set(columns)
    return df.select(*[(F.col(c).try_cast("double").alias(c) if c in targets else F.col(c)) for c in df.columns])


def normalize_label(df: DataFrame, label: str) -> DataFrame:
    """Remove every '.' from the label text, so '>40K.' and '>40K' agree."""
    return df.withColumn(label, F.regexp_replace(F.col(label), r"\.", ""))


def format_table(df: DataFrame, names: Sequence[str], spec: FeatureSpec) -> DataFrame:
    """Positional strings to a typed table in one projection.

    Leading spaces go from every field, positional columns take ``names``,
    continuous features become doubles (null when malformed) and the label
    loses its dots.
    """
    out = []
    positional = {f"_c{i}": n for i, n in enumerate(names)}
    for c in df.columns:
        name = positional.get(c, c)
        value = F.ltrim(F.col(c)) if c in positional else F.col(c)
        if name in spec.continuous:
            value = value.try_cast("double")
        elif name == spec.label:
            value = F.regexp_replace(value, r"\.", "")
        out.append(value.alias(name))
    return df.select(*out)


def override_column(df: DataFrame, column: str, value) -> DataFrame:
    """Set one column to a constant on every row."""
    return df.withColumn(column, F.lit(value))


def add_row_id(df: DataFrame, column: str = "row_id") -> DataFrame:
    """A unique, non-consecutive 64-bit id.

    The id depends on partitioning, so it is only stable for a table that is
    materialised (written or checkpointed) before the id is used twice;
    prefer a natural key where there is one.
    """
    return df.withColumn(column, F.monotonically_increasing_id())


def number_rows(df: DataFrame, column: str, order: Sequence[Column | str], within: Sequence[str] = ()) -> DataFrame:
    """Number rows from 0, without gaps, in the given order and per value of the ``within`` columns.

    A window over a whole table or a large group would put all of it in one
    task. Here rows are dealt by range and numbered inside their partition,
    and every partition then adds how many rows of the group come before it.
    Only those counts, a few per partition, are gathered. Rows that are equal
    in ``order`` come in any order, so end it with a key where that matters.
    """
    keys = [*within, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The numbers depend on how rows were dealt, so that is written before it is used twice.
    rows = written(add_row_id(dealt, column), "numbered").withColumn("_part", F.shiftright(column, 33))
    held = rows.groupBy(*within, "_part").agg(F.min(column).alias("_low"), F.count("*").alias("_held"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
    held = held.select("_part", "_low", "_before", *[F.col(c).alias(f"_{k}") for k, c in enumerate(within)])
    same = F.col("_part") == F.col("_in")
    for k, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_{k}"))
    joined = rows.join(held.withColumnRenamed("_part", "_in"), same)
    return joined.withColumn(column, F.col(column) - F.col("_low") + F.col("_before")).select(*df.columns, column)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    return a.unionByName(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; nulls compare equal (SQL EXCEPT DISTINCT)."""
    return a.subtract(b)


def one_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, for tables whose rows with an equal key are whole-row copies
    (re-delivered files, client retries).

    Under that promise a plain ``distinct`` is exact, and it plans as a hash
    aggregate; ``dropDuplicates(keys)`` would keep ``first()`` of every other
    column, which for text columns plans as a sort of the whole table. The
    keys document the promise; they are not needed for the computation.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown key columns: {missing}")
    return df.distinct()


def spread(table: DataFrame) -> DataFrame:
    """Round-robin a table read straight from files over the cluster when it has fewer splits than cores.

    Meant for such scans only: their splits are known without running a job.
    A large input passes through unchanged; a single small file would keep
    the parsing that follows on one task.
    """
    target = table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() < target:
        return table.repartition(target)
    return table


def gather_copies(table: DataFrame, key: str) -> DataFrame:
    """Deal a table read straight from files so that rows with an equal key meet, in tasks of bounded size.

    A small compressed file can hold millions of rows. Dropping copies as it is
    scanned would keep all of them in one task's memory; dealt like this, a
    distinct that includes the key needs no further shuffle. The rows are
    counted from the files' footers.
    """
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // GATHERED_ROWS))
    return table.repartition(tasks, key)


def deal_by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Deal rows by a hash of their unique key, in key order within each partition.

    The layout then depends on the data and on ``partitions``, not on the size
    of the cluster, so what samples by partition, such as a forest's bootstrap,
    repeats exactly.

    In each pass of a fit, every partition sends the statistics of all nodes,
    however few its rows. So by default there is one partition per
    ``DEALT_ROWS`` rows, but ``DEALT_LEAST`` at least, or
    ``spark.sql.shuffle.partitions`` if that is less.
    """
    if partitions is None:
        least = min(DEALT_LEAST, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        partitions = max(least, -(-df.count() // DEALT_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)
