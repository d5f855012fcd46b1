"""The corpus pipeline: from raw documents to packed training sequences in five stages.

Each stage is a function of ``(spark, docs, source_dir)``; its result is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import unique_documents
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.passage_dedup import remove_repeated_passages
from quarry.llm.quality_model import good_documents
from quarry.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, accepts."""
    return good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per text, white space aside."""
    return unique_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document per group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those left without any text go."""
    clean = remove_repeated_passages(docs).where("removed_words = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    changed = clean.select("doc_id", F.col("text").alias("__text"))
    return (docs.join(changed, "doc_id").withColumn("text", F.when(F.col("text").isNotNull(), F.col("__text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("substring dedup", distinct_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over ``documents``; stage results go to the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
