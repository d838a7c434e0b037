"""What a score is worth at every cutoff: running totals, threshold curves and the area under them.

All three work on counts per distinct score. Totals run in two levels, within
chunks of the ordered counts and then across the chunks, so no task holds all
scores however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.operators.prepare import number_rows

#: Rows whose totals run in one task.
CHUNK = 100_000


def running_totals(
    df: DataFrame, values: Sequence[str], order: Sequence[Column | str], within: Sequence[str] = (), chunk: int = CHUNK
) -> DataFrame:
    """Add ``<value>_so_far`` for each of ``values``: its sum up to this row, in ``order`` and per group of ``within``.

    ``order`` must tell the rows of a group apart.
    """
    placed = number_rows(df, "_place", order, within).withColumn("_chunk", F.floor(F.col("_place") / chunk))
    sums = placed.groupBy(*within, "_chunk").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*within).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_chunk").alias("_of"), *[F.col(c).alias(f"_in{k}") for k, c in enumerate(within)],
        *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values],
    )
    same = F.col("_chunk") == F.col("_of")
    for k, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_in{k}"))
    inside = Window.partitionBy(*within, "_chunk").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(v).over(inside).alias(f"{v}_so_far") for v in values]).join(sums, same)
    return summed.select(*df.columns, *[(F.col(f"{v}_so_far") + F.col(f"_{v}")).alias(f"{v}_so_far") for v in values])


def score_counts(scored: DataFrame, score: str, positive: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score (and ``by``): ``hits``, the positive rows, and ``misses``, the others."""
    hit = F.coalesce(positive, F.lit(False)).cast("long")
    return scored.groupBy(*by, score).agg(F.sum(hit).alias("hits"), F.sum(1 - hit).alias("misses"))


def threshold_curve(scored: DataFrame, score: str, positive: Column) -> DataFrame:
    """What flagging every row from a score on would catch, per distinct score.

    Columns: threshold, flagged, caught (flagged positive rows), precision,
    recall and false_positive_rate; a rate whose denominator is zero is null.
    """
    counts = score_counts(scored, score, positive)
    hits, misses = counts.agg(F.sum("hits"), F.sum("misses")).first()
    flagged = F.col("hits_so_far") + F.col("misses_so_far")
    return running_totals(counts, ["hits", "misses"], [F.desc(score)]).select(
        F.col(score).alias("threshold"),
        flagged.alias("flagged"),
        F.col("hits_so_far").alias("caught"),
        (F.col("hits_so_far") / flagged).alias("precision"),
        F.try_divide(F.col("hits_so_far"), F.lit(hits)).alias("recall"),
        F.try_divide(F.col("misses_so_far"), F.lit(misses)).alias("false_positive_rate"),
    )


def area_under_curve(scored: DataFrame, score: str, positive: Column, by: Sequence[str]) -> DataFrame:
    """The chance that a positive row outscores another one, ties counting half: ``by`` and ``auc``.

    Each score's hits beat all misses below it and tie with its own, which is
    the rank-sum statistic; nothing is binned or sampled. A group without both
    kinds of rows has a null ``auc``.
    """
    counts = running_totals(score_counts(scored, score, positive, by), ["misses"], [score], within=by)
    # Twice the pairs won, a whole number; decimals hold it beyond the range of a long.
    won = F.col("hits").cast("decimal(18,0)") * (2 * F.col("misses_so_far") - F.col("misses")).cast("decimal(19,0)")
    sums = counts.groupBy(*by).agg(F.sum(won).cast("double").alias("won"), F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    pairs = 2 * F.col("hits").cast("double") * F.col("misses")
    return sums.select(*by, F.try_divide(F.col("won"), pairs).alias("auc"))
