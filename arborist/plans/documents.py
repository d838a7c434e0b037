"""Document quality: a shallow tree on simple text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators.models import fit_tree
from arborist.operators.prepare import spread
from arborist.operators.split import hash_split
from arborist.session import written
from arborist.spec import FeatureSpec

SPEC = FeatureSpec(label="quality_text", continuous=("length", "words", "distinct_ratio", "symbol_ratio"))


# Java regex white space (\s): space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def with_text_statistics(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus length (characters), words (white-space separated
    tokens), distinct_ratio (distinct lower-cased tokens per word, 0 without
    words) and symbol_ratio (characters that are neither letters, digits nor
    white space, per character; 0 for empty text).

    Whole texts, built-in functions only. The work is staged in three
    projections so that each regular expression and split runs once per text;
    the optimizer keeps an expensive expression in its own projection when it
    is referenced more than once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    stage1 = df.select(
        *keep,
        F.char_length(body).alias("_length"),
        F.char_length(F.regexp_replace(body, r"[\p{L}\p{N}\s]+", "")).alias("_symbols"),
        F.btrim(body, F.lit(WHITE_SPACE)).alias("_trimmed"),
    )
    stage2 = stage1.select(
        *keep, "_length", "_symbols",
        F.when(F.col("_trimmed") == "", F.lit(0)).otherwise(F.size(F.split("_trimmed", r"\s+"))).alias("_words"),
        F.size(F.array_distinct(F.split(F.lower("_trimmed"), r"\s+"))).alias("_distinct"),
    )
    return stage2.select(
        *keep,
        F.col("_length").cast("double").alias("length"),
        F.col("_words").cast("double").alias("words"),
        F.when(F.col("_words") > 0, F.col("_distinct") / F.col("_words")).otherwise(F.lit(0.0)).alias("distinct_ratio"),
        F.when(F.col("_length") > 0, F.col("_symbols") / F.col("_length")).otherwise(F.lit(0.0)).alias("symbol_ratio"),
    )


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every labelled document, with its quality flag.

    Statistics are computed before the join, so only five numbers per
    document cross the shuffle, never the text itself.
    """
    docs = with_text_statistics(spread(spark.read.parquet(f"{folder}/documents.parquet")), "text", keep=("doc_id",))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where(F.col("quality").isNotNull())
    return docs.join(labels, "doc_id").withColumn("quality_text", F.col("quality").cast("string"))


def document_quality_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted quality flag of every test document from a depth-3 gini tree."""
    rows = written(hash_split(labelled_documents(spark, folder), "doc_id", 0.8, seed=100), "document-statistics")
    model = fit_tree(rows.where(F.col("split") == "train"), SPEC, max_depth=3, max_bins=32, seed=1, key="doc_id")
    scored = model.score(rows.where(F.col("split") == "test"))
    return scored.select("doc_id", "quality", F.col("predicted_label").cast("int").alias("predicted"))
