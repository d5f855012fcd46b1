"""Reference SQL kept beside the jobs: each ``<job>.sql`` file states the job's result in plain
DuckDB SQL over the input tables registered as views under their own names. The test suite runs
each against the same Parquet inputs and compares the results with the Spark job's output."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` next to the plan modules."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
