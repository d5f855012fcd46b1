"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one in five, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents that are not held out.

    The choice follows a hash of the id, so it is the same at every run and spreads over the table. The
    chosen labels, at most ``rows`` pairs of numbers, are broadcast to the documents. A repeated id counts
    once; NULL ids and labels are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
    chosen = (usable.select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("__id"), "__id", "label").limit(rows).dropDuplicates(["__id"]))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("doc_id", "text", "label"))
