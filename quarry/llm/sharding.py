"""Placing documents into shards along a Hilbert curve over their metadata.

Several columns are quantised into a few order-preserving steps each (cut at their quantiles), the
step numbers are the coordinates of a cell, and cells are visited in the order of a Hilbert curve.
Neighbours on the curve are neighbours in every dimension, so a shard, being one run of the curve,
covers a narrow range of each column and readers that filter on any of them can skip most shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.numbering import numbered
from quarry.llm.text import whole_text
from quarry.session import checkpoint_dir


def hilbert_position(cell: tuple[int, ...], bits: int) -> int:
    """Distance along the Hilbert curve of a cell whose coordinates have ``bits`` bits each.

    Works from the coarsest bit down. Each level's orthant is numbered in Gray-code order as seen from
    the curve's current entry corner and direction, which then turn for the next level.
    """
    dims = len(cell)

    def turned_left(corner: int, by: int) -> int:
        by %= dims
        return ((corner << by) | (corner >> (dims - by))) & ((1 << dims) - 1)

    def ones_at_end(number: int) -> int:
        return (~number & (number + 1)).bit_length() - 1

    entry = direction = position = 0
    for level in reversed(range(bits)):
        corner = sum(((x >> level) & 1) << axis for axis, x in enumerate(cell))
        gray = turned_left(corner ^ entry, -(direction + 1))
        step = 0
        while gray:
            step, gray = step ^ gray, gray >> 1
        position = (position << dims) | step
        if step:
            even = (step - 1) // 2 * 2
            entry ^= turned_left(even ^ (even >> 1), direction + 1)
            direction += ones_at_end(step if step % 2 else step - 1)
        direction = (direction + 1) % dims
    return position


def text_cuts(docs: DataFrame, name: str, steps: int) -> list[str]:
    """Up to ``steps - 1`` values of a string column that split its rows into nearly equal runs.

    Whole strings count, however much of their beginning they share. Distinct values with their row counts are
    sorted by range; each range adds up its own, and only the ranges' totals and the cuts reach the driver.
    """
    checkpoint_dir(docs.sparkSession)
    values = (docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint())
    starts, total = [], 0
    for part, rows in sorted(tuple(r) for r in values.groupBy("part").agg(F.sum("n")).collect()):
        starts.append((part, total))
        total += rows
    if not total:
        return []
    offsets = docs.sparkSession.createDataFrame(starts, "part int, start long")
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    steps_before, steps_upto = ((rows * steps / F.lit(total)).cast("long") for rows in (F.col("upto") - F.col("n"), F.col("upto")))
    return [r.value for r in values.join(F.broadcast(offsets), "part").withColumn("upto", upto)
            .where((steps_upto > steps_before) & (F.col("upto") < total)).select("value").collect()]


def curve_order(docs: DataFrame, dimensions: list[str], bits: int = 4) -> DataFrame:
    """``docs`` with ``curve_index``, the Hilbert position of its quantised ``dimensions``.

    Each dimension is cut at up to ``2**bits - 1`` quantiles of all rows, approximate ones for numbers; NULL
    takes the lowest step. The curve's table has ``2**(bits * dimensions)`` entries whatever the data size.
    """
    steps = 2 ** bits
    marks = [i / steps for i in range(1, steps)]
    texts = {name for name, kind in docs.dtypes if kind == "string"}
    numbers = [d for d in dimensions if d not in texts]
    found = {d: text_cuts(docs, d, steps) for d in dimensions if d in texts}
    if numbers:
        row = docs.agg(*[F.percentile_approx(F.col(d).cast("double"), marks, 10_000) for d in numbers]).first()
        found |= {d: cuts or [] for d, cuts in zip(numbers, row)}
    cell = F.lit(0)
    for name in dimensions:
        value = F.col(name) if name in texts else F.col(name).cast("double")
        coordinate = F.lit(0)
        for cut in set(found[name]):
            coordinate = coordinate + F.when(value > cut, 1).otherwise(0)
        cell = cell * steps + coordinate
    count = len(dimensions)
    curve = [hilbert_position(tuple((c >> (bits * (count - 1 - i))) & (steps - 1) for i in range(count)), bits)
             for c in range(steps ** count)]
    table = F.split(F.lit(",".join(map(str, curve))), ",").cast("array<int>")
    return docs.withColumn("curve_index", F.get(table, cell))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 16, id_col: str = "doc_id",
                   bits: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, gapless from 0).

    Shards are equal runs of the curve, so their row counts differ by one at most. Rows of one cell
    are ordered by a hash of the id, then the id; a range partitioning on that order sorts the rows
    in parallel even if one source holds most of them. Row numbers come from the partitions' sizes.
    Repeated rows each get a slot of their own, NULLs are ordinary values, and an empty table stays
    empty. Input columns named ``shard``, ``slot`` or ``curve_index`` are replaced.
    """
    placed = curve_order(docs.drop("shard", "slot"), dimensions, bits).withColumn("__mix", F.xxhash64(id_col))
    ranked, total = numbered(placed, ["curve_index", "__mix", id_col], "__rank")
    return (ranked.withColumn("shard", F.expr(f"int(__rank * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"__rank - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("__mix", "__rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under ``path``, its files in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of equal row counts.

    Shards follow language, source and size. ``size`` is the text's UTF-8 bytes plus one; the text
    itself is read once and does not travel.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    facts = docs.select("doc_id", "lang", "source", (F.octet_length(whole_text("text")) + 1).cast("long").alias("size"),
                        F.crc32(whole_text("text")).alias("text_crc32"))
    return (hilbert_shards(facts, ["lang", "source", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
