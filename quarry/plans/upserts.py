"""Merge document batches into keyed tables: each key keeps its winning document.

Parquet has no ``MERGE``, so the merge is partition-level copy-on-write. The target is a Parquet
folder partitioned by ``key_bucket = pmod(xxhash64(key), buckets)``. For each batch:

1. keep the batch's winner per key (by the table's winner order);
2. read only the target buckets the batch touches (partition pruning on ``key_bucket``);
3. keep the winner per key over those stored rows and the batch winners;
4. stage the result, then overwrite exactly those buckets (dynamic partition overwrite).

Winners are chosen by a total order that is stored with each row, so the result does not depend on
how documents are split into batches or in which order batches arrive, and re-merging a batch
changes nothing. A stop between staging and the overwrite leaves the target as it was; the batch
can simply be re-run. With a transactional table format the same plan is one ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_iso_utc
from quarry.operators.dedup import keep_last
from quarry.plans.replication import moderation_queue_columns, user_recommendations_columns
from quarry.session import hadoop_path_exists, remove_own_path, run_id, source_tag, workspace_path
from quarry.sources import read_collection

BUCKET_COL = "key_bucket"
# Buckets bound what a small batch rewrites; a large bucket is written by several tasks.
DEFAULT_BUCKETS = 64


@dataclass(frozen=True)
class MergeSpec:
    """How documents of one collection merge: key, stored columns and winner order.

    ``order`` lists expressions over the source document; the largest wins (NULL loses).
    """

    key: str
    columns: Callable[[], list[Column]]
    order: Callable[[], list[Column]]
    buckets: int = DEFAULT_BUCKETS

    def output_names(self, docs: DataFrame) -> list[str]:
        return docs.select(*self.columns()).columns

    def order_names(self) -> list[str]:
        return [f"win_{i}" for i in range(len(self.order()))]


def shape_batch(docs: DataFrame, spec: MergeSpec) -> DataFrame:
    """Output columns, the winner-order columns and the key bucket for a batch of documents."""
    order = [o.alias(n) for o, n in zip(spec.order(), spec.order_names())]
    shaped = docs.select(*spec.columns(), *order)
    return shaped.withColumn(BUCKET_COL, F.pmod(F.xxhash64(spec.key), F.lit(spec.buckets)).cast("int"))


def merge_batch(spark: SparkSession, docs: DataFrame, target: str, spec: MergeSpec) -> int:
    """Merge one batch of documents into the target folder; returns the rows written."""
    winners = keep_last(shape_batch(docs, spec), spec.key, spec.order_names())
    touched = sorted(r[BUCKET_COL] for r in winners.select(BUCKET_COL).distinct().collect())
    if not touched:
        return 0
    candidates = winners
    if hadoop_path_exists(spark, target):
        stored = spark.read.parquet(target).where(F.col(BUCKET_COL).isin(touched))
        candidates = winners.unionByName(stored.select(*winners.columns))
    merged = keep_last(candidates, spec.key, spec.order_names())
    staging = workspace_path(spark, "_staging", "merge", run_id())
    try:
        # rows of a bucket come together, and large buckets are split over writers by their size
        (merged.hint("rebalance", F.col(BUCKET_COL))
         .write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staging))
        staged = spark.read.parquet(staging)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET_COL).parquet(target))
        written = staged.count()
    finally:
        remove_own_path(spark, staging)
    return written


def merged_rows(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The merged table's visible columns (without the bookkeeping columns)."""
    return spark.read.parquet(target).select(*columns)


def _recommendation_order() -> list[Column]:
    # the newest last_updated wins (NULL loses to any time); equal times go to the larger _id
    return [parse_iso_utc("last_updated"), F.col("_id")]


def _moderation_order() -> list[Column]:
    # the last arrival, the largest _id, wins
    return [F.col("_id")]


RECOMMENDATIONS = MergeSpec("user_id", user_recommendations_columns, _recommendation_order)
MODERATION = MergeSpec("review_id", moderation_queue_columns, _moderation_order)


def _merge_collection(spark: SparkSession, source_dir: str, collection: str, spec: MergeSpec,
                      target: str | None) -> DataFrame:
    docs = read_collection(spark, source_dir, collection)
    path = target or workspace_path(spark, "merged", collection, source_tag(source_dir))
    merge_batch(spark, docs, path, spec)
    return merged_rows(spark, path, spec.output_names(docs))


def upsert_latest_recommendations(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the recommendation documents so each user holds the list with the latest time."""
    return _merge_collection(spark, source_dir, "user_recommendations_src", RECOMMENDATIONS, target)


def upsert_moderation_queue(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge the moderation documents so each review holds its last-arriving decision."""
    return _merge_collection(spark, source_dir, "moderation_queue_src", MODERATION, target)
