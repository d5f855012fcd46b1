"""Shared fixtures: one local Spark session, the input folders, and a DuckDB runner.

The folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` inputs comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from quarry.session import build_session

INPUT_TABLES = [
    "iot_readings", "temperature_readings", "user_sessions_src", "event_logs_src", "support_tickets_src",
    "user_recommendations_src", "moderation_queue_src", "nutrition_xml", "pets_json", "event_sessions_src",
    "moderation_decisions_src",
]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="quarry-tests-"))


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        app="quarry-tests", master="local[8]", shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
        },
    )
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table registered as a view under its name."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (1, round(f, 6) if math.isfinite(f) else f)
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (2, str(v))


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float, decimal.Decimal)) and isinstance(b, (int, float, decimal.Decimal)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_rows: list[tuple], expected_rows: list[tuple], columns: list[str] | None = None):
    """Compare two bags of rows, order-insensitive, with a tolerance on numbers."""
    got = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_canon(v) for v in r))
    want = sorted((tuple(r) for r in expected_rows), key=lambda r: tuple(_canon(v) for v in r))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            name = columns[j] if columns else j
            assert _same(a, b), f"row {i} column {name}: {a!r} != {b!r}\n got {g}\nwant {w}"


def assert_matches_sql(df, source_dir: str, sql: str):
    """The DataFrame's rows equal the SQL result's, column by column in the same order."""
    cols, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols)
