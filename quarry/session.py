"""Session-level settings shared by every job: where outputs go and where lineage is cut.

Jobs never hard-code a location. Outputs live under a *workspace* root, which is the session
setting ``quarry.workspace`` when present and otherwise a ``quarry`` folder under
``spark.sql.warehouse.dir`` (shared storage on a cluster). Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset do we pick one under the
workspace and register it, which is what happens in local test sessions.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import SparkSession

WORKSPACE_KEY = "quarry.workspace"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def workspace_root(spark: SparkSession) -> str:
    """Root folder for tables, stage files, models and stream progress written by the jobs.

    All machines must share it, as they share Spark's warehouse. A path does not tell whether it is shared: a
    plain one can be a network mount.
    """
    root = spark.conf.get(WORKSPACE_KEY, None)
    if root:
        return _strip_slash(root)
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/quarry"


def source_tag(source: str) -> str:
    """Short stable tag for an input location, so state kept per source never mixes sources."""
    return hashlib.sha1(_strip_slash(source).encode("utf-8")).hexdigest()[:12]


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace_root(spark), *[p.strip("/") for p in parts]])


def run_id() -> str:
    return uuid.uuid4().hex[:16]


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; registers one under the workspace only if none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    fallback = workspace_path(spark, "_checkpoints")
    sc.setCheckpointDir(fallback)
    return fallback


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside ``path``; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it appears at once or not at all."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staging output only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


_SETTINGS_LOCK = threading.RLock()


class SessionConf:
    """Temporarily set session options and restore the previous values on exit.

    Session options are shared by all threads, so one block runs at a time.
    """

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self._spark = spark
        self._settings = dict(settings)
        self._saved: dict[str, str | None] = {}

    def __enter__(self):
        _SETTINGS_LOCK.acquire()
        for key, value in self._settings.items():
            self._saved[key] = self._spark.conf.get(key, None)
            self._spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self._saved.items():
            if value is None:
                self._spark.conf.unset(key)
            else:
                self._spark.conf.set(key, value)
        _SETTINGS_LOCK.release()
        return False


def overwrite_mode(spark: SparkSession, mode: str) -> SessionConf:
    """`INSERT OVERWRITE` obeys only the session setting, so scope it to one statement."""
    return SessionConf(spark, {"spark.sql.sources.partitionOverwriteMode": mode})


def build_session(app: str = "quarry", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
