"""Reference SQL for the streaming jobs' final results, kept beside them (see
``quarry.plans.reference_sql``)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
