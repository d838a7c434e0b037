"""Order risk: a planted-rule classification table built from orders, customers and nations.

The label is a known rule of the features, so a correct tree reproduces it
exactly; the noisy copy of the label measures errors a perfect model must
still make. This makes the whole flow (join, hash split, index, fit, score,
confusion) checkable row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborist.operators import evaluate
from arborist.operators.models import fit_tree
from arborist.operators.split import hash_split
from arborist.session import written
from arborist.spec import FeatureSpec

SPEC = FeatureSpec(
    label="planted",
    categorical=("segment", "priority", "nation"),
    continuous=("price_band", "balance_band", "order_year"),
)
# Segments and priority of the planted high-risk rule.
RISKY_SEGMENTS = ("AUTOMOBILE", "BUILDING")
URGENT = "1-URGENT"
CLASSES = ("high", "low")


def order_risk_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order joined to its customer and nation, with banded numbers,
    the planted risk label and a noisy copy flipped on every 20th order key.

    ``nation`` is a fixed 25-row dimension and is broadcast; the customer join
    is left to the planner (sort-merge at scale, broadcast when AQE sees a
    small side).
    """
    orders = spark.read.parquet(f"{folder}/orders.parquet").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "o_orderpriority"
    )
    customer = spark.read.parquet(f"{folder}/customer.parquet").select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    nation = spark.read.parquet(f"{folder}/nation.parquet").select("n_nationkey", "n_name")
    joined = orders.join(customer, orders["o_custkey"] == customer["c_custkey"]).join(
        F.broadcast(nation), F.col("c_nationkey") == F.col("n_nationkey")
    )
    rule = (
        (F.col("o_totalprice") >= 250000) & F.col("c_mktsegment").isin(*RISKY_SEGMENTS)
    ) | ((F.col("o_orderpriority") == URGENT) & (F.col("c_acctbal") >= 5000))
    planted = F.when(F.coalesce(rule, F.lit(False)), "high").otherwise("low")
    flipped = F.when(planted == "high", "low").otherwise("high")
    return joined.select(
        F.col("o_orderkey").alias("id"),
        F.col("c_mktsegment").alias("segment"),
        F.col("o_orderpriority").alias("priority"),
        F.col("n_name").alias("nation"),
        F.floor(F.col("o_totalprice") / 25000).cast("double").alias("price_band"),
        F.floor(F.col("c_acctbal") / 1000).cast("double").alias("balance_band"),
        F.year("o_orderdate").cast("double").alias("order_year"),
        planted.alias("planted"),
        F.when(F.col("o_orderkey") % 20 == 0, flipped).otherwise(planted).alias("label"),
    )


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    return hash_split(order_risk_table(spark, folder), "id", 0.8, seed=100)


def order_risk_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and id sum on each side of the reproducible 80/20 hash split."""
    return split_table(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("id").alias("id_sum"))


#: Stands for a missing band; below every real one.
NO_BAND = -1_000_000.0


def _filled(df: DataFrame) -> DataFrame:
    """Every row, with NO_BAND for missing numbers, so that the tree can score it."""
    return df.fillna(NO_BAND, subset=list(SPEC.continuous))


def order_risk_model(spark: SparkSession, folder: str):
    """Depth-5 gini tree (42 bins, seed 1) fitted on the train side with the planted label."""
    rows = written(split_table(spark, folder), "order-risk")
    train = _filled(rows.where(F.col("split") == "train"))
    return fit_tree(train, SPEC, max_depth=5, max_bins=42, seed=1, key="id"), rows


def order_risk_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the planted-rule tree on the test side, against the noisy label."""
    model, rows = order_risk_model(spark, folder)
    scored = model.score(_filled(rows.where(F.col("split") == "test")))
    return evaluate.confusion_counts(scored, "label", "predicted_label", CLASSES)


def order_risk_stump(spark: SparkSession, folder: str) -> DataFrame:
    """Best single gini split of price_band for automobile and building train orders.

    Thresholds are midpoints of consecutive distinct bands; class counts left of
    each threshold are running sums over the bands, so the whole search is one
    aggregate and one window over the distinct bands (a few dozen rows).
    """
    rows = split_table(spark, folder).where(
        (F.col("split") == "train") & F.col("segment").isin(*RISKY_SEGMENTS) & F.col("price_band").isNotNull()
    )
    bands = rows.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("label") == "high").cast("long")).alias("h")
    )
    w = Window.orderBy("price_band")
    total = Window.partitionBy(F.lit(0))
    stats = bands.select(
        "price_band",
        F.lead("price_band").over(w).alias("next_band"),
        F.sum("n").over(w).alias("nl"),
        F.sum("h").over(w).alias("hl"),
        F.sum("n").over(total).alias("nt"),
        F.sum("h").over(total).alias("ht"),
    ).where(F.col("next_band").isNotNull())

    def gini(h, n):
        p = h / n
        return F.lit(1.0) - p * p - (F.lit(1.0) - p) * (F.lit(1.0) - p)

    nl, hl, nt, ht = (F.col(c).cast("double") for c in ("nl", "hl", "nt", "ht"))
    nr, hr = nt - nl, ht - hl
    gain = gini(ht, nt) - (nl / nt) * gini(hl, nl) - (nr / nt) * gini(hr, nr)
    best = stats.select(((F.col("price_band") + F.col("next_band")) / 2).alias("threshold"), gain.alias("gain"))
    return best.orderBy(F.col("gain").desc(), F.col("threshold").asc()).limit(1).select(
        F.lit("price_band").alias("feature"), "threshold", "gain"
    )
