"""Default settings shared by the plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from meterflow.schedule import Schedule
from meterflow.sinks.scratch import create_scratch_dir

# Plans default to a fixed clock so that their results are reproducible.
SCHEDULE = Schedule(clock=datetime(2023, 6, 1, 12, 22, 30))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch directory."""
    return str(out_dir) if out_dir else create_scratch_dir(spark)
