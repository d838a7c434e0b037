"""From raw documents to packed training sequences.

Each stage gets what the one before kept: toxic documents go, then those of
poor quality, then all but one of near-duplicates; passages that several
documents share are cut out, and the rest is packed for training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.keys import document_key
from arborist.llm.packing import pack_documents
from arborist.llm.quality import quality_verdicts
from arborist.llm.similar import similar_documents
from arborist.llm.storage import stored
from arborist.llm.suffixes import remove_repeated_passages
from arborist.llm.toxicity import learn_toxicity, score_toxicity

TOXIC_FROM = 0.7
#: Words of a passage that is cut out where it repeats.
PASSAGE = 50


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with a key in place of doc_id, which may be missing or shared by several texts."""
    return docs.select(document_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose keys aren't the doc_id of a rejected one."""
    keys = rejected.select(F.col("doc_id").alias("key"))
    return docs.withColumn("key", document_key()).join(keys, "key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels in `sf_dir`, is below TOXIC_FROM."""
    return without(docs, score_toxicity(keyed(docs), learn_toxicity(spark, sf_dir)).where(F.col("score") >= TOXIC_FROM))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return without(docs, quality_verdicts(keyed(docs)).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once if its row repeats.

    One without an id stays only if no other of its group has one.
    """
    named = docs.withColumn("key", document_key())
    groups = similar_documents(keyed(docs)).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = groups.join(named.select("key", "doc_id"), "key").groupBy("component_id").agg(F.min(order).alias("first"))
    return named.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of PASSAGE or more words that occur more than once."""
    cut = remove_repeated_passages(keyed(docs), PASSAGE, words=True).where("n_removed > 0")
    cut = cut.select(F.col("doc_id").alias("key"), F.col("kept").cast("string").alias("kept")).dropDuplicates(["key"])
    # Written, so that the shuffled texts behind it are gone when all texts are shuffled again.
    cut = stored(cut, "cut")
    text = F.coalesce("kept", "text")
    joined = docs.withColumn("key", document_key()).join(cut, "key", "left")
    return joined.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
