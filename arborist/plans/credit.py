"""Credit default: a typed client extract, per-class splits and a default tree on 23 numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborist.operators import evaluate, explain
from arborist.operators.models import TreeModel, fit_tree
from arborist.operators.prepare import one_row_per_key
from arborist.operators.split import stratified_split
from arborist.session import fresh_path
from arborist.sources.csv import read_csv_inferred
from arborist.sources.tables import input_state
from arborist.spec import FeatureSpec

LABEL = "default_payment_next_month"
# Repayment status columns, latest month first (the extract has no PAY_1).
PAY_COLUMNS = ("PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6")
# The 23 numeric model inputs, in vector order.
FEATURES = (
    ("LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE")
    + PAY_COLUMNS
    + tuple(f"BILL_AMT{i}" for i in range(1, 7))
    + tuple(f"PAY_AMT{i}" for i in range(1, 7))
)
# Fraction of each default class sampled into train.
FRACTIONS = {0: 0.8, 1: 0.8}
SEED = 100
SPEC = FeatureSpec(label="label_text", continuous=FEATURES)
# Column types of the typed table: a 64-bit client id, 32-bit integers elsewhere.
TYPED_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in FEATURES]
    + [T.StructField(LABEL, T.IntegerType())]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; a missing column raises."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def ingest_csv(spark: SparkSession, csv_path: str, table_path: str, expected_rows: int | None = None) -> DataFrame:
    """Read the extract from CSV with a header and inferred types, check it, write it typed.

    Inference must find an integer type for every column; a column inferred as
    text or double means a malformed extract and stops the job, as does a row
    count other than ``expected_rows``. Returns the typed table read back.
    """
    raw = read_csv_inferred(spark, csv_path)
    wrong = [f.name for f in raw.schema if f.dataType not in (T.IntegerType(), T.LongType())]
    if wrong:
        raise ValueError(f"columns not inferred as integers: {wrong}")
    typed = conform(raw, TYPED_SCHEMA)
    if expected_rows is not None:
        got = typed.count()
        if got != expected_rows:
            raise ValueError(f"read {got} rows, expected {expected_rows}")
    typed.write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def clients(spark: SparkSession, folder: str) -> DataFrame:
    """The extract, one row per client ID."""
    return one_row_per_key(spark.read.parquet(f"{folder}/credit_clients.parquet"), "ID")


def split_clients(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(clients(spark, folder), "ID", LABEL, FRACTIONS, seed=SEED)


def credit_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test per client: 0.8 of each default class by hash of ID, seed 100."""
    return split_clients(spark, folder).select("ID", LABEL, "split")


def credit_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per default class overall ('all') and on each side of the split."""
    rows = split_clients(spark, folder)
    per_split = rows.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))
    overall = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).select(F.lit("all").alias("split"), LABEL, "n")
    return per_split.unionByName(overall)


def credit_payment_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per repayment status code of every month column, nulls and undocumented codes included."""
    items = [F.struct(F.lit(c).alias("pay_column"), F.col(c).cast("int").alias("status")) for c in PAY_COLUMNS]
    long = clients(spark, folder).select(F.explode(F.array(*items)).alias("_p")).select("_p.*")
    return long.groupBy("pay_column", "status").agg(F.count(F.lit(1)).alias("n"))


def credit_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients moved from each repayment status to each other one, month by month.

    Shows how arrears build up or clear. ``share`` is that of the clients who had the first status.
    """
    months = PAY_COLUMNS[::-1]
    steps = [
        F.struct(
            F.lit(a).alias("from_month"), F.lit(b).alias("to_month"),
            F.col(a).cast("int").alias("from_status"), F.col(b).cast("int").alias("to_status"),
        )
        for a, b in zip(months, months[1:])
    ]
    moves = clients(spark, folder).select(F.inline(F.array(*steps)))
    counted = moves.groupBy("from_month", "to_month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of status codes is left, so the window is small.
    left = F.sum("n").over(Window.partitionBy("from_month", "from_status"))
    return counted.withColumn("share", F.col("n") / left)


_FITTED: dict = {}


def _eligible(df: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok).select(
        "ID", LABEL, "split", F.col(LABEL).cast("string").alias("label_text"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
    )


def eligible_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with all 23 numbers present, with their side of the split."""
    return _eligible(split_clients(spark, folder))


def credit_model(spark: SparkSession, folder: str) -> tuple[TreeModel, DataFrame]:
    """Default tree (gini, depth 5, 32 bins) on the train clients with all 23 numbers present."""
    key = input_state(spark, folder, "credit_clients")
    rows = eligible_clients(spark, folder)
    if key not in _FITTED:
        _FITTED[key] = fit_tree(rows.where(F.col("split") == "train"), SPEC, max_depth=5, max_bins=32, seed=1, key="ID")
    return _FITTED[key], rows


def credit_default_tree_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Predicted default (0 or 1) of every eligible test client.

    Writes the class counts and the test error under ``out``.
    """
    out = out or fresh_path(spark, "credit-default-tree")
    predictions = _predictions(spark, folder)
    credit_class_balance(spark, folder).write.parquet(f"{out}/class_balance")
    evaluate.accuracy(predictions, LABEL, "predicted", "test_clients").write.parquet(f"{out}/accuracy")
    return predictions


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    model, rows = credit_model(spark, folder)
    scored = model.score(rows.where(F.col("split") == "test"))
    return scored.select("ID", LABEL, F.col("predicted_label").cast("int").alias("predicted"))


def credit_tree_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the credit default tree."""
    return evaluate.accuracy(_predictions(spark, folder), LABEL, "predicted", "test_clients")


def credit_tree_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Four (actual, predicted) default counts on the test clients, zero-filled."""
    return evaluate.confusion_counts(
        _predictions(spark, folder), LABEL, "predicted", (0, 1), value_type=T.IntegerType()
    )


def credit_tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 columns ranked by impurity-decrease importance."""
    model, _ = credit_model(spark, folder)
    return explain.feature_importances(spark, model)


def credit_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Decision rules of the credit tree on the named client columns."""
    model, _ = credit_model(spark, folder)
    described, paths = explain.tree_tables(spark, model, {})
    rules = explain.leaf_rules(described, paths)
    return rules.select("rule", "depth", F.col("prediction").cast("int").alias("prediction"), "train_rows")
