"""Incremental sync that loads each enrolled meter's new readings into the target as wide rows.

Rows and checkpoints cannot be written in one transaction. Rows are written first, skipping
existing keys; checkpoints are written second and never move backward. The sync is therefore
idempotent, and a run that fails at any point can simply be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.jobs.scan_log import ScanLog
from meterflow.operators import incremental
from meterflow.operators.dimensions import enrich_intervals
from meterflow.schedule import Schedule
from meterflow.sinks.scratch import materialize
from meterflow.sinks.table import Table

OVERFLOW_REASON = "a measure does not fit its number format"


class SyncSource(Protocol):
    """Interface for the source system that the sync reads from."""

    codes: DataFrame

    def due_intervals(self, windows: DataFrame) -> DataFrame:
        """Return the measures of the wide rows in each meter's extraction window."""


class SyncTarget(Protocol):
    """Interface for the target system that the sync writes to."""

    def read_checkpoints(self) -> DataFrame:
        """Return ``meter_id`` and ``last_ts``; a meter may be missing or duplicated."""

    def read_intervals(self) -> DataFrame:
        """Return all wide rows in the target's storage format."""

    def append(self, intervals: DataFrame, windows: DataFrame) -> DataFrame:
        """Atomically insert rows with new keys, and return all input rows, materialized."""

    def append_until_refused(
        self, intervals: DataFrame, windows: DataFrame
    ) -> DataFrame | None:
        """Insert each meter's new rows, stopping before the first one the target rejects.

        Return the ``meter_id``, ``ts`` and ``reason`` of the rejected rows, if any.
        """

    def advance(self, high_water_marks: DataFrame) -> None:
        """Advance each meter's checkpoint to its high-water mark."""


@dataclass(frozen=True)
class SyncRun:
    """A run's extraction windows and the wide rows in them, with ``status`` and ``reason``."""

    windows: DataFrame
    assessed: DataFrame

    @property
    def loaded(self) -> DataFrame:
        """The run's rows that are in the target, whether inserted by this run or an earlier one."""
        return self.assessed.filter(F.col("status") == incremental.ACCEPTED).drop(
            "status", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        return self.assessed.filter(F.col("status") != incremental.ACCEPTED)

    @property
    def report(self) -> DataFrame:
        return incremental.build_run_report(self.windows, self.assessed)


def extract_new_intervals(source: SyncSource, windows: DataFrame) -> DataFrame:
    """Return the rows that a run over ``windows`` would load, without writing anything."""
    return enrich_intervals(source.due_intervals(windows), source.codes)


def load_rows(
    source: SyncSource,
    roster: DataFrame,
    target: SyncTarget,
    schedule: Schedule,
    quarantine: Table | None = None,
    *,
    log: ScanLog | None = None,
    is_bad: Column | None = None,
) -> SyncRun:
    """Run the first phase of the sync: write the due rows without advancing the checkpoints."""
    windows = materialize(
        incremental.build_extraction_windows(
            roster, target.read_checkpoints(), schedule
        )
    )
    quarantined = (
        _filter_to_windows(quarantine.read(), windows)
        if quarantine
        else windows.limit(0)
    )
    scan_windows = log.narrow(windows, quarantined) if log else windows
    intervals = source.due_intervals(scan_windows)
    if quarantine is None:
        loaded = target.append(enrich_intervals(intervals, source.codes), scan_windows)
        status_columns = {
            "status": F.lit(incremental.ACCEPTED),
            "reason": F.lit(None).cast("string"),
        }
        return SyncRun(windows, loaded.withColumns(status_columns))

    if log:
        # Where a blocked meter has no new data, reuse its quarantined rows instead of rescanning.
        unchanged = quarantined.join(
            scan_windows.select("meter_id", "lo"), "meter_id"
        ).filter("ts < lo")
        intervals = intervals.union(unchanged.select(intervals.columns))
    run = _load_until_first_bad_row(
        enrich_intervals(intervals, source.codes), windows, target, is_bad
    )
    _update_quarantine(quarantine, run)
    return run


def run_sync(
    source: SyncSource,
    roster: DataFrame,
    target: SyncTarget,
    schedule: Schedule,
    quarantine: Table | None = None,
    *,
    log: ScanLog | None = None,
    is_bad: Column | None = None,
) -> SyncRun:
    """Load the rows due at ``schedule.clock``, then advance the checkpoints.

    With a ``quarantine``, a meter stops loading at its first row that matches ``is_bad`` (by
    default, an overflow) or that the target rejects. That row and the meter's later rows are
    quarantined; other meters are unaffected. With a ``log``, ranges that earlier runs found empty
    are not rescanned.
    """
    run = load_rows(
        source, roster, target, schedule, quarantine, log=log, is_bad=is_bad
    )
    target.advance(incremental.compute_high_water_marks(run.loaded))
    if log:
        remaining_windows = incremental.build_extraction_windows(
            roster, target.read_checkpoints(), schedule
        )
        log.record(remaining_windows, run.rejected)
    return run


def sync_in_lanes(
    source: SyncSource,
    roster: DataFrame,
    target: SyncTarget,
    schedule: Schedule,
    reports_dir: str,
    lag_threshold: timedelta = incremental.LANE_LAG_THRESHOLD,
    lanes: Iterable[str] = incremental.LANES,
    get_scan_log: Callable[[str], ScanLog | None] = lambda lane: None,
) -> DataFrame:
    """Sync up-to-date and lagging meters in separate runs, so a backlog does not delay new rows.

    Write each lane's report to its own folder in ``reports_dir`` and return each meter's ``lane``.
    """
    windows = incremental.build_extraction_windows(
        roster, target.read_checkpoints(), schedule
    )
    meter_lanes = materialize(
        incremental.with_lane(windows, lag_threshold).select("meter_id", "lane")
    )
    for lane in lanes:
        if lane not in incremental.LANES:
            raise ValueError(f"unknown lane {lane!r}")
        lane_roster = meter_lanes.filter(F.col("lane") == lane)
        run = run_sync(source, lane_roster, target, schedule, log=get_scan_log(lane))
        write_run_report(
            run.report.withColumn("lane", F.lit(lane)),
            f"{reports_dir}/{lane}",
            schedule,
        )
    return meter_lanes


def release_quarantine(
    source: SyncSource, target: SyncTarget, quarantine: Table, schedule: Schedule
) -> SyncRun:
    """Re-extract the quarantined rows from the source and load those that are no longer blocked.

    Other rows are unaffected. The quarantine is updated last, so an interrupted run loses no data.
    """
    quarantined = quarantine.read().select(schemas.INTERVALS.names)
    windows = materialize(
        incremental.get_batch_windows(quarantined).withColumn(
            "hi", timestamp_ntz_literal(schedule.cutoff)
        )
    )
    quarantined = _filter_to_windows(quarantined, windows)
    join_keys = schemas.INTERVAL_KEY
    refreshed = materialize(
        extract_new_intervals(source, windows).join(quarantined, join_keys, "left_semi")
    )
    retry_rows = refreshed.unionByName(
        quarantined.join(refreshed, join_keys, "left_anti")
    )
    run = _load_until_first_bad_row(
        retry_rows.select(schemas.INTERVALS.names), windows, target
    )
    target.advance(incremental.compute_high_water_marks(run.loaded))
    _update_quarantine(quarantine, run)
    return run


def write_run_report(
    report: DataFrame, reports_dir: str, schedule: Schedule
) -> DataFrame:
    """Write a run's report to a path named after ``schedule.clock``. A rerun overwrites it."""
    path = f"{reports_dir}/{schedule.clock:%Y%m%dT%H%M%S}"
    table = Table(report.sparkSession, path, report.schema)
    table.replace(report)
    return table.read()


def _load_until_first_bad_row(
    intervals: DataFrame,
    windows: DataFrame,
    target: SyncTarget,
    is_bad: Column | None = None,
) -> SyncRun:
    if is_bad is None:
        reason = F.when(incremental.has_measure_overflow(), OVERFLOW_REASON)
    else:
        reason = F.when(is_bad, "the job's own test failed")
    has_reason = F.col("reason").isNotNull()
    validated = materialize(intervals.withColumn("reason", reason))
    run = SyncRun(windows, incremental.isolate_failures(validated, has_reason))
    write_errors = target.append_until_refused(
        run.loaded, incremental.get_batch_windows(run.loaded)
    )
    if write_errors is None:
        return run
    join_keys = schemas.INTERVAL_KEY
    with_errors = validated.join(
        write_errors.withColumnRenamed("reason", "refusal"), join_keys, "left"
    )
    validated = with_errors.select(
        *intervals.columns, F.coalesce("refusal", "reason").alias("reason")
    )
    return SyncRun(windows, incremental.isolate_failures(validated, has_reason))


def _update_quarantine(quarantine: Table, run: SyncRun) -> None:
    """Replace each meter's quarantined rows up to its window end with the run's rejected rows."""
    existing = quarantine.read()
    window_ends = run.windows.select("meter_id", "hi")
    retained = existing.join(window_ends, "meter_id", "left").filter(
        "hi IS NULL OR ts > hi"
    )
    quarantine.replace_if_different(retained.drop("hi").unionByName(run.rejected))


def _filter_to_windows(intervals: DataFrame, windows: DataFrame) -> DataFrame:
    with_bounds = intervals.join(windows.select("meter_id", "lo", "hi"), "meter_id")
    return with_bounds.filter("ts BETWEEN lo AND hi").select(intervals.columns)
