"""Removing lines that many documents share, such as menus, notices and footers.

Every line is normalised and hashed, the distinct documents of each hash are counted, and a line found
in too many of them stays only in the last one. Only hashes are shuffled to find such lines; texts meet
their dropped line numbers once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import BLANKS, whole_text
from quarry.operators.skew import join_per_key
from quarry.session import checkpoint_dir


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def remove_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """One row per input row: ``<id_col>, text, n_lines, n_dropped``.

    Lines whose key has at least ``min_chars`` characters and stands in at least ``min_docs`` documents are
    dropped, except in the document with the largest id among them, which keeps all its copies. The others
    are joined again in their order. NULL and empty texts are one empty line. Rows that repeat an id count as one document.
    A row without an id counts for nothing and keeps its lines. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
             .withColumn("version", F.xxhash64("text")))
    lines = (texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .select("id", "version", "line", line_key(F.col("content")).alias("key"))
             .where(F.col("id").isNotNull() & (F.length("key") >= min_chars))
             .select("id", "version", "line", F.xxhash64("key").alias("one"), F.xxhash64(F.lit(1), "key").alias("two"))
             .checkpoint())
    total = lines.count()
    groups = (lines.groupBy("one", "two")
              .agg(F.count_distinct("id").alias("docs"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= min_docs)
              .select("one", "two", F.when(F.col("docs") >= min_docs, F.col("last")).alias("keeper"), "rows").checkpoint())
    dropped = (join_per_key(lines, groups, ["one", "two"], total).where("id <> keeper")
               .groupBy("id", "version").agg(F.collect_set("line").alias("dropped")))
    content = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("content") - 1), "dropped")
    return (texts.join(dropped, ["id", "version"], "left").withColumn("content", content)
            .select(F.col("id").alias(id_col),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(stay, lambda line: F.get("content", line)), "\n")).alias("text"),
                    F.size("content").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def documents_without_common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest and line counts of every document after removing lines that three or more documents share."""
    return (remove_common_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
