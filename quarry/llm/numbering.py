"""Gapless row numbers in a given order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def numbered(rows: DataFrame, order: list[str], out: str) -> tuple[DataFrame, int]:
    """``rows`` with ``out``, their position from 0 in the order of ``order``, and how many there are.

    A range partitioning sorts the rows in parallel; each partition counts its own, and the partitions'
    sizes (one number each) shift those counts. The sorted rows are checkpointed first, so a lost
    executor cannot change the numbering.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id()).withColumn("__row", in_partition).checkpoint())
    starts, total = [], 0
    for part, size in sorted(tuple(r) for r in ranged.groupBy("__part").count().collect()):
        starts.append((part, total))
        total += size
    offsets = spark.createDataFrame(starts, "__part int, __start long")
    return (ranged.join(F.broadcast(offsets), "__part").withColumn(out, F.col("__start") + F.col("__row"))
            .drop("__part", "__row", "__start")), total
