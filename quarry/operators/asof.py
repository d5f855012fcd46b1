"""The value in force at a moment: for each row, the latest value of its group at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def latest_at(rows: DataFrame, values: DataFrame, group: str, at: str, tie: str, carry: Sequence[str],
              partitions: int | None = None) -> DataFrame:
    """``rows`` with the ``carry`` columns of the latest of ``values`` in the same ``group``, at or before ``at``.

    Of equal times the larger ``tie`` counts; without such a value the columns are NULL, as they are for rows without a time.
    ``values`` without a time are never in force. Both sides are sorted together by group and time, so no row meets more
    than one value. A large group is split over range partitions; the value that each part starts with comes from a
    table of at most one row per partition.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.struct(*carry)
    left = rows.select(F.col(group).alias("__group"), F.col(at).alias("__at"), F.lit(1).alias("__side"), F.lit(None).cast(values.schema[tie].dataType).alias("__tie"),
                       F.xxhash64(*rows.columns).alias("__mix"), F.struct(*rows.columns).alias("__row"))
    right = values.where(F.col(at).isNotNull()).select(
        F.col(group).alias("__group"), F.col(at).alias("__at"), F.lit(0).alias("__side"), F.col(tie).alias("__tie"),
        F.lit(0).cast("long").alias("__mix"), value.alias("__value"))
    order = ["__at", "__side", "__tie", "__mix"]
    part = Window.partitionBy("__part", "__group").orderBy(*order)
    found = (left.unionByName(right, allowMissingColumns=True)
             .repartitionByRange(n, "__group", *order).withColumn("__part", F.spark_partition_id())
             .withColumn("__last", F.lead(F.lit(False), 1, True).over(part))
             .withColumn("__value", F.last("__value", ignorenulls=True).over(part.rowsBetween(Window.unboundedPreceding, 0)))
             .drop("__tie", "__mix").checkpoint())
    earlier = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    started = (found.where("__last").select("__group", "__part", F.last("__value", ignorenulls=True).over(earlier).alias("__before"))
               .where("__before is not null"))
    return (found.where("__side = 1").join(F.broadcast(started), ["__group", "__part"], "left")
            .withColumn("__value", F.when(F.col("__at").isNotNull(), F.coalesce("__value", "__before")))
            .select("__row.*", *[F.col("__value")[c].alias(c) for c in carry]))
