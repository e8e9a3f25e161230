"""Streaming jobs that pivot readings into wide interval rows, either append-only or by upsert."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import (
    bucket_start,
    floor_minute,
    minutes,
    timestamp_ntz_literal,
)
from meterflow.jobs.scan_log import ScanLog
from meterflow.jobs.sync import SyncRun, SyncTarget, run_sync, write_run_report
from meterflow.operators import incremental, reshape
from meterflow.operators.dimensions import enrich_intervals
from meterflow.operators.readings import filter_measures
from meterflow.operators.skew import broadcast_if_fits, fits_broadcast
from meterflow.schedule import Schedule
from meterflow.sinks.table import Table
from meterflow.streaming.job import StreamJob
from meterflow.streaming.state import MAX_FOLDERS, DailyTable, HourlyTable

CELLS_SCHEMA = schemas.build_schema(
    meter_id=schemas.LONG,
    ts=schemas.TIMESTAMP_NTZ,
    present=schemas.INT,
    **dict.fromkeys(schemas.MEASURES, schemas.QUANTITY),
)


def iter_schedules(
    schedule: Schedule,
    now: Callable[[], datetime] = datetime.now,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[Schedule]:
    """Yield ``schedule`` with the current time, immediately and then at the start of each step."""
    while True:
        current = replace(schedule, clock=now())
        yield current
        next_tick = current.tick + timedelta(minutes=schedule.step_minutes)
        while (wait_seconds := (next_tick - now()).total_seconds()) > 0:
            sleep(wait_seconds)


class PendingCellStore(ScanLog):
    """Stage readings that may still be loaded, as cells that are merged when a sync needs them.

    ``live`` holds cells that no run has scanned yet. Cells that a run could not load, because the
    current reading is missing or the meter is not enrolled, move to ``parked`` and are re-read
    only when the scan log marks them as relevant.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.live = Table(spark, f"{path}/live", CELLS_SCHEMA)
        self.parked = DailyTable(spark, f"{path}/parked", CELLS_SCHEMA)

    def arrivals(self) -> DataFrame:
        is_anchor = f"{reshape.all_present_sql(['i_a'])} AS is_anchor"
        return self.live.read().selectExpr("meter_id", "ts", is_anchor)

    def acknowledge(self) -> None:
        """No-op: cells stop counting as arrivals once ``sweep`` moves them to ``parked``."""

    def due_intervals(self, windows: DataFrame) -> DataFrame:
        cells = self.live.read()
        if parked_days := self.parked.partitions():
            min_date = windows.filter("lo <= hi").selectExpr("date(min(lo))").first()[0]
            days_to_read = {
                day for day in parked_days if min_date and day >= f"day={min_date}"
            }
            cells = cells.union(self.parked.read(days_to_read))
        due_cells = incremental.filter_readings_in_window(cells, windows).withColumn(
            "ts", bucket_start("ts", 1)
        )
        return reshape.finalize_cells(reshape.merge_cells(due_cells), reshape.INTERVAL)

    def sweep(self, run: SyncRun, checkpoints: DataFrame, schedule: Schedule) -> None:
        """Delete cells covered by their checkpoint and move other scanned cells to ``parked``."""
        latest_checkpoints = broadcast_if_fits(
            incremental.get_latest_checkpoints(checkpoints)
        )
        checkpoint_ts = floor_minute(
            F.coalesce("last_ts", timestamp_ntz_literal(schedule.default_start))
        )
        is_expired = F.col("ts") < checkpoint_ts + minutes(schedule.step_minutes)

        def with_checkpoint(cells: DataFrame) -> DataFrame:
            return cells.join(latest_checkpoints, "meter_id", "left")

        if self.parked.version:
            candidates = with_checkpoint(
                self.parked.read(self.parked.partitions_of(run.loaded))
            )
            days = self.parked.partitions_of(candidates.filter(is_expired))
            self.parked.replace(
                with_checkpoint(self.parked.read(days)).filter(~is_expired), days
            )
        live_cells = self.live.read()
        is_scanned = F.col("ts") <= timestamp_ntz_literal(schedule.cutoff)
        deferred_cells = with_checkpoint(live_cells.filter(is_scanned)).filter(
            ~is_expired
        )
        self.parked.append(reshape.merge_cells(deferred_cells))
        self.live.replace(live_cells.filter(~is_scanned))
        self.parked.compact(MAX_FOLDERS)


@dataclass(frozen=True)
class _StreamSource:
    due_intervals: Callable[[DataFrame], DataFrame]
    codes: DataFrame


class StreamingSyncJob(StreamJob):
    """Run the interval sync from a streaming source.

    Micro-batches only stage pending cells. The sync runs after the streams are drained, because
    advancing a checkpoint partway through a backlog would skip the rest of it. Each run calls
    ``roster`` and ``codes`` for a fresh snapshot of those tables and writes a run report.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: Callable[[], DataFrame],
        codes: Callable[[], DataFrame],
        target: SyncTarget,
        quarantine: Table | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.roster = roster
        self.codes = codes
        self.target = target
        self.quarantine = quarantine
        self.pending = PendingCellStore(spark, f"{path}/pending")

    def prepare(self, readings: DataFrame) -> DataFrame:
        return filter_measures(readings, reshape.INTERVAL).select(
            schemas.READINGS.names
        )

    def absorb(self, batch: DataFrame) -> None:
        """Append the batch's cells. Replays are safe because the sync merges duplicates."""
        self.pending.live.append(
            reshape.aggregate_pending_cells(batch, reshape.INTERVAL)
        )

    def result(self) -> DataFrame:
        return self.target.read_intervals()

    def sync(self, schedule: Schedule) -> SyncRun:
        """Load the pending cells that are due."""
        source = _StreamSource(self.pending.due_intervals, self.codes())
        target = self.target
        run = run_sync(
            source, self.roster(), target, schedule, self.quarantine, log=self.pending
        )
        write_run_report(run.report, f"{self.path}/reports", schedule)
        self.pending.sweep(run, target.read_checkpoints(), schedule)
        return run

    def run(self, readings: DataFrame, schedules: Iterable[Schedule]) -> None:
        """Drain the stream and sync once per schedule. Runs forever with ``iter_schedules``."""
        for schedule in schedules:
            self.catch_up(readings)
            self.sync(schedule)


class UpsertIntervalsJob(StreamJob):
    """Upsert wide interval rows as late and revised readings arrive.

    The underlying cells are stored alongside the wide rows, including cells that are not in the
    output yet because the reading they depend on has not arrived.
    """

    def __init__(
        self, spark: SparkSession, path: str, codes: DataFrame, n_buckets: int = 1
    ) -> None:
        super().__init__(spark, path)
        self.codes = codes
        self.cells = HourlyTable(spark, f"{path}/cells", CELLS_SCHEMA, n_buckets)
        self.intervals = HourlyTable(
            spark, f"{path}/intervals", schemas.INTERVALS, n_buckets
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return reshape.readings_to_cells(readings, reshape.INTERVAL)

    def absorb(self, batch: DataFrame) -> None:
        affected_partitions = self.cells.merge(
            batch,
            partial(reshape.fold_cells, layout=reshape.INTERVAL),
            partial(reshape.unfold_cells, layout=reshape.INTERVAL),
        )
        wide_df = reshape.finalize_cells(
            self.cells.read(affected_partitions), reshape.INTERVAL
        )
        enriched_df = enrich_intervals(wide_df, self.codes)
        # Cells are already clustered by hour when read, so repartition only after a shuffle join.
        if not fits_broadcast(self.codes):
            enriched_df = self.intervals.by_hour(enriched_df)
        self.intervals.replace(enriched_df, affected_partitions)

    def result(self) -> DataFrame:
        return self.intervals.read()
