"""Run one job from the command line and print (or save) its result.

    python -m quarry quarry.plans.sensor.temperature_extremes /data/exports
    python -m quarry quarry.plans.marts.build_warehouse /data/exports --master local[8]
    python -m quarry quarry.plans.events.daily_revenue /data/exports --out /data/reports/daily_revenue

The job is any function of ``(spark, source_dir)`` named by its dotted path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.session import WORKSPACE_KEY, build_session


def resolve(dotted: str):
    module_name, _, attr = dotted.rpartition(".")
    if not module_name:
        raise SystemExit(f"expected a dotted path such as quarry.plans.sensor.clean_readings, got {dotted!r}")
    return getattr(importlib.import_module(module_name), attr)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of a function (spark, source_dir) -> DataFrame")
    parser.add_argument("source_dir", help="folder holding the input exports")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--workspace", default=None, help="root folder for tables, stages and stream progress")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    extra = {WORKSPACE_KEY: args.workspace} if args.workspace else None
    existing = SparkSession.getActiveSession()
    spark = build_session(app=args.job, master=args.master, extra=extra)
    result = resolve(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
