"""Where a stream keeps its output and checkpoint, and when it has to start over.

Spark's file source knows a file by its name, so it would skip an export that was replaced under the
same name. Each job therefore records the files it is about to read. New files continue the stream;
once a recorded file has changed, the job gets a fresh folder and reads all files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import hadoop_path_exists, source_tag, workspace_path

FILES = "path STRING, modificationTime TIMESTAMP, length BIGINT, generation INT"


def _files(spark: SparkSession, source_pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(source_pattern).select("path", "modificationTime", "length")


def progress_folder(spark: SparkSession, source_pattern: str, job: str) -> str:
    """The job's folder for the source files as they are now."""
    root = workspace_path(spark, "streams", job, source_tag(source_pattern))
    log = f"{root}/files"
    known = spark.read.schema(FILES).parquet(log) if hadoop_path_exists(spark, log) else spark.createDataFrame([], FILES)
    generation = known.agg(F.max("generation")).first()[0] or 0
    current = _files(spark, source_pattern)
    latest = known.where(F.col("generation") == generation).drop("generation")
    if not latest.join(current, "path").where(
            (latest["modificationTime"] != current["modificationTime"]) | (latest["length"] != current["length"])).isEmpty():
        generation += 1
        latest = latest.limit(0)
    new = current.join(latest.select("path"), "path", "left_anti").withColumn("generation", F.lit(generation))
    if not new.isEmpty():
        new.write.mode("append").parquet(log)
    return f"{root}/{generation}"
