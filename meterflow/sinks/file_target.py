"""Sync target backed by Parquet tables in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from meterflow import schemas
from meterflow.functions.clock import month_partition_columns
from meterflow.operators.incremental import upsert_checkpoints
from meterflow.sinks.table import Table


def interval_table(spark: SparkSession, path: str, **extra_columns: DataType) -> Table:
    """Return a table of wide interval rows, partitioned by each interval's year and month."""
    return Table(
        spark,
        path,
        schemas.build_schema(schemas.INTERVALS, **extra_columns),
        month_partition_columns(),
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return a table for interval rows rejected by a sync, with ``status`` and ``reason``."""
    return interval_table(spark, path, status=schemas.STRING, reason=schemas.STRING)


class FileTarget:
    """Stores intervals, checkpoints and quarantined rows under ``path``.

    ``initial_checkpoints`` are used until the first run has committed its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_checkpoints: DataFrame | None = None,
    ) -> None:
        self.intervals = interval_table(spark, f"{path}/intervals")
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self.checkpoints = Table(spark, f"{path}/checkpoints", schemas.CHECKPOINTS)
        self._starting_checkpoints = initial_checkpoints

    def read_checkpoints(self) -> DataFrame:
        if self._starting_checkpoints is not None and not self.checkpoints.version:
            return self._starting_checkpoints
        return self.checkpoints.read()

    def read_intervals(self) -> DataFrame:
        return self.intervals.read()

    def append(self, intervals: DataFrame, windows: DataFrame) -> DataFrame:
        return self.intervals.append_new(intervals, windows)

    def append_until_refused(self, intervals: DataFrame, windows: DataFrame) -> None:
        self.append(intervals, windows)

    def advance(self, new_checkpoints: DataFrame) -> None:
        merged_df = upsert_checkpoints(self.read_checkpoints(), new_checkpoints)
        changed_df = merged_df.filter("NOT last_ts <=> old_ts")
        if not self.checkpoints.version or not changed_df.isEmpty():
            self.checkpoints.replace(merged_df)
