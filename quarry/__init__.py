"""quarry: batch ETL and analytics jobs for sensor readings and document collections, on Spark.

The package is organised by layer:

* ``quarry.functions``  – Column -> Column helpers (text clean-up, time parsing, exact rounding).
* ``quarry.operators``  – DataFrame -> DataFrame building blocks (dedup, quantiles, top-k, graphs).
* ``quarry.sources``    – readers with declared schemas (document exports, XML, JSON, CSV).
* ``quarry.sinks``      – table and file writers (full refresh, partition reload, CSV).
* ``quarry.plans``      – the jobs users run; each takes ``(spark, source_dir)``.
* ``quarry.streaming``  – Structured Streaming versions of the replication and rollup jobs.
* ``quarry.synthetic``  – seeded generators for the five document collections.
"""

__version__ = "0.1.0"
