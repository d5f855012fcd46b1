"""Exact deduplication of documents by content.

Two texts are equal when they are identical after deleting all ASCII white space. Documents are
grouped by the 128-bit MD5 digest of that squeezed text *together with the squeezed text itself*, so
Spark compares bytes inside a digest group and two texts that merely share a digest stay apart.
The grouping is a partial aggregate: every map task sends one row per distinct text, and a text
that fills a third of the corpus costs no more than any other. Only digests travel back to the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import whole_text, without_blanks


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``<id_col>, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters before squeezing stays, then the one with the
    smallest id. NULL and blank texts all equal the empty text and form one group. Rows that repeat
    an id are all reported and counted; they share one verdict, so ``unique_documents`` is the way to
    keep a single row. A NULL id sorts before every other. An empty table gives an empty result.
    Other columns are ignored.
    """
    keyed = (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
             .select("id", F.length("text").alias("chars"), without_blanks(F.col("text")).alias("squeezed"))
             .withColumn("digest", F.md5("squeezed")))
    groups = (keyed.groupBy("digest", "squeezed")
              .agg(F.min(F.struct((-F.col("chars")).alias("rank"), "id")).alias("first"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("digest", F.sha2("squeezed", 256).alias("text_sha256"),
                      F.col("first.id").alias("keep_id"), "group_size"))
    members = keyed.select("id", "digest", F.sha2("squeezed", 256).alias("text_sha256"))
    return (members.join(groups, ["digest", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def unique_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns.

    Ids are assumed unique and not NULL here; a repeated id keeps all of its rows.
    """
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept_id"]), "left_semi")


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
