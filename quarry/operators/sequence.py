"""Position and predecessor of every row within its group, without putting a group in one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group inside a single task, so one group
holding a third of the rows becomes one enormous task. Here the rows are *range*-partitioned on
(group, order): Spark samples the key distribution, so a hot group is split across consecutive
partitions. ``row_number`` and ``lag`` run per partition and group; then the few groups that continue
across a partition boundary are stitched: their offset and predecessor come from the last row of each
part, at most one continuing group per partition, so the correction table is bounded by the partition
count and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_PID, _SEQ, _LAST = "__pid", "__seq", "__last"


def sequence_within_groups(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
                           partitions: int | None = None) -> DataFrame:
    """Add ``seq`` (1-based position within ``group`` by ``order``) and ``prev_<c>`` (the value of
    ``c`` on the previous row of the group, NULL on the first) for each ``c`` in ``carry``.

    ``order`` must make rows of a group totally ordered; ``group`` must not be NULL.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = Window.partitionBy(_PID, group).orderBy(*order)
    rows = (df.repartitionByRange(n, group, *order).withColumn(_PID, F.spark_partition_id())
            .select("*", F.row_number().over(part).cast("long").alias(_SEQ),
                    F.lead(F.lit(False), 1, True).over(part).alias(_LAST),
                    *[F.lag(c).over(part).alias(f"prev_{c}") for c in carry])
            .checkpoint())

    parts = Window.partitionBy(group).orderBy(_PID)
    continued = rows.where(_LAST).select(
        group, _PID,
        F.sum(_SEQ).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("offset"),
        *[F.lag(c).over(parts).alias(f"adj_{c}") for c in carry],
    ).where(F.col("offset").isNotNull())

    joined = rows.join(F.broadcast(continued), [group, _PID], "left")
    first_here = F.col("offset").isNotNull() & (F.col(_SEQ) == 1)
    return joined.select(
        *df.columns,
        (F.col(_SEQ) + F.coalesce("offset", F.lit(0))).alias("seq"),
        *[F.when(first_here, F.col(f"adj_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
    )
