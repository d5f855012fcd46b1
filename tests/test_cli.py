"""The command-line runner resolves a job by dotted path and saves its result."""

from __future__ import annotations

import pytest

from quarry.__main__ import main, resolve
from quarry.plans import sensor


def test_resolve_dotted_path():
    assert resolve("quarry.plans.sensor.temperature_percentile_bounds") is sensor.temperature_percentile_bounds
    with pytest.raises(SystemExit):
        resolve("no_dots")


def test_run_job_and_save(spark, sf0001, scratch):
    out = str(scratch / "cli_out")
    main(["quarry.plans.sensor.temperature_percentile_bounds", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["p5", "p95", "indoor_values"]  # the session is still running
