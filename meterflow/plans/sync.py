"""Plans for the incremental interval sync to Parquet tables, plus run reports and exports."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics.target_audit import summarize_append
from meterflow.jobs import sync
from meterflow.jobs.scan_log import FileScanLog
from meterflow.operators import incremental
from meterflow.operators.readings import apply_corrections, filter_received_by
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sinks import csv_export
from meterflow.sinks.file_target import FileTarget
from meterflow.sinks.scratch import materialize
from meterflow.sources.files import ParquetCatalog

LAST_RUN_BEFORE_OUTAGE = datetime(2023, 5, 31, 18, 7)


def _open_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[ParquetCatalog, FileTarget]:
    tables = ParquetCatalog(spark, data_dir, verify=True)
    return tables, FileTarget(
        spark, resolve_output_dir(spark, out_dir), tables.checkpoints
    )


def _run_sync(
    spark: SparkSession,
    data_dir: str,
    schedule: Schedule,
    out_dir: str | None,
    isolate: bool,
) -> sync.SyncRun:
    """Run one sync. Skip the scan log without ``out_dir``, as later runs can't find a temp dir."""
    scan_log = FileScanLog(spark, f"{out_dir}/scan_log", data_dir) if out_dir else None
    tables, target = _open_tables(spark, data_dir, out_dir)
    quarantine = target.quarantine if isolate else None
    return sync.run_sync(
        tables.source, tables.roster, target, schedule, quarantine, log=scan_log
    )


def sync_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append and return each enrolled meter's new wide rows, and advance the checkpoints."""
    return _run_sync(spark, data_dir, schedule, out_dir, isolate=False).loaded


SYNC_INTERVALS_SQL = f"SELECT * FROM {sql.SYNCED_INTERVALS}"


def sync_in_lanes(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    limit_hours: float = 12,
    lane: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync up-to-date meters first and backlogged meters second, or only the given ``lane``.

    Returns the target rows joined with each meter's lane and checkpoint.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    lanes = [lane] if lane else incremental.LANES
    scan_logs = {
        name: FileScanLog(spark, f"{output_dir}/scan_log_{name}", data_dir)
        for name in lanes
        if out_dir
    }
    tables, target = _open_tables(spark, data_dir, output_dir)
    backlog_threshold = timedelta(hours=limit_hours)
    reports_dir = f"{output_dir}/reports"
    meter_lanes_df = sync.sync_in_lanes(
        tables.source,
        tables.roster,
        target,
        schedule,
        reports_dir,
        backlog_threshold,
        lanes,
        scan_logs.get,
    )
    meter_state_df = meter_lanes_df.join(target.read_checkpoints(), "meter_id", "left")
    return target.read_intervals().join(meter_state_df, "meter_id", "left")


SYNC_IN_LANES_SQL = f"""
    SELECT s.*, if(hi - lo > INTERVAL 12 HOUR, 'behind', 'level') AS lane,
           max(ts) OVER (PARTITION BY meter_id) AS last_ts
    FROM {sql.SYNCED_INTERVALS} s JOIN {sql.ranges()} USING (meter_id)"""


def write_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Append a run to a target seeded with history, and count appended rows per meter and month."""
    tables, target = _open_tables(spark, data_dir, out_dir)
    existing_df = target.intervals.start_with(
        tables.stored_intervals
    ).read_partitioned()
    sync.load_rows(tables.source, tables.roster, target, schedule)
    return summarize_append(existing_df, target.intervals.read_partitioned())


WRITE_MONTHLY_SQL = f"""
    SELECT meter_id, {sql.PERIOD}, count(*) AS n_rows, count(*) FILTER (added) AS n_appended,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT meter_id, ts, false AS added FROM stored_intervals
          UNION ALL
          SELECT meter_id, ts, true
          FROM {sql.SYNCED_INTERVALS} ANTI JOIN stored_intervals USING (meter_id, ts))
    GROUP BY ALL"""


def upsert_checkpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the checkpoints for a run, and report which were inserted, updated or kept."""
    tables, target = _open_tables(spark, data_dir, out_dir)
    old_checkpoints_df = target.read_checkpoints()
    windows_df = incremental.build_extraction_windows(
        tables.roster, old_checkpoints_df, schedule
    )
    due_keys_df = incremental.get_due_keys(tables.phase_readings, windows_df)
    high_water_marks_df = materialize(incremental.compute_high_water_marks(due_keys_df))
    target.advance(high_water_marks_df)
    return incremental.upsert_checkpoints(old_checkpoints_df, high_water_marks_df)


UPSERT_CHECKPOINTS_SQL = f"""
    SELECT coalesce(c.meter_id, m.meter_id) AS meter_id, c.last_ts AS old_ts,
           coalesce(m.last_ts, c.last_ts) AS last_ts,
           CASE WHEN m.meter_id IS NULL THEN 'kept'
                WHEN c.meter_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM {sql.LATEST_CHECKPOINTS} c FULL JOIN {sql.HIGH_WATER_MARKS} m ON c.meter_id = m.meter_id"""


def resume_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    last_run: datetime = LAST_RUN_BEFORE_OUTAGE,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate recovery: a run, an outage, a run that fails before checkpointing, and a restart.

    Each run reopens the target. Returns all stored rows joined with their meter's checkpoint.
    """
    tables = ParquetCatalog(spark, data_dir, verify=True)
    output_dir = resolve_output_dir(spark, out_dir)

    def open_target() -> FileTarget:
        return FileTarget(spark, output_dir, tables.checkpoints)

    pre_outage_source = replace(
        tables.source, readings=filter_received_by(tables.readings, last_run)
    )
    sync.run_sync(
        pre_outage_source,
        tables.roster,
        open_target(),
        replace(schedule, clock=last_run),
    )
    sync.load_rows(tables.source, tables.roster, open_target(), schedule)
    sync.run_sync(tables.source, tables.roster, open_target(), schedule)
    return (
        open_target()
        .read_intervals()
        .join(open_target().read_checkpoints(), "meter_id", "left")
    )


_RECEIVED_BEFORE_OUTAGE = f"""(
    SELECT * FROM {sql.READINGS} WHERE coalesce(received_at <= '2023-05-31 18:07:00', true))"""
_FIRST_RUN_WINDOWS = sql.ranges(cutoff="TIMESTAMP '2023-05-31 17:45:00'")

RESUME_SYNC_SQL = f"""
    WITH first_run AS MATERIALIZED {sql.wide_rows(sql.due(_RECEIVED_BEFORE_OUTAGE, _FIRST_RUN_WINDOWS))},
    advanced AS (SELECT * FROM checkpoints UNION ALL SELECT meter_id, ts FROM first_run),
    second_run AS {sql.wide_rows(sql.due(windows=sql.ranges("advanced")))}
    SELECT *, max(ts) OVER (PARTITION BY meter_id) AS last_ts
    FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)"""


def isolate_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync with quarantine enabled, and return each row with its status: accepted, bad or held."""
    return _run_sync(spark, data_dir, schedule, out_dir, isolate=True).assessed.drop(
        "reason"
    )


ISOLATE_FAILURES_SQL = f"SELECT * FROM {sql.INTERVALS_WITH_STATUS}"


def release_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply manual corrections and load the quarantined rows that they unblock.

    Runs a sync first if the target has no quarantine table yet. Returns every previously
    quarantined row with its ``old_status`` and its new ``status``: released, held or bad.
    """
    tables, target = _open_tables(spark, data_dir, out_dir)
    if not target.quarantine.version:
        sync.run_sync(tables.source, tables.roster, target, schedule, target.quarantine)
    old_status_df = target.quarantine.read().selectExpr(
        *schemas.INTERVAL_KEY, "status AS old_status"
    )
    corrected_df = apply_corrections(tables.readings, tables.reading_corrections)
    source = replace(tables.source, readings=corrected_df)
    run = sync.release_quarantine(source, target, target.quarantine, schedule)
    status_expr = f"if(status = '{incremental.ACCEPTED}', 'released', status) AS status"
    revalidated_df = run.assessed.join(old_status_df, schemas.INTERVAL_KEY)
    return revalidated_df.selectExpr(
        *schemas.INTERVALS.names, "old_status", status_expr
    )


_CORRECTED_READINGS = f"""(
    SELECT r.* REPLACE (if(correction_id IS NULL, r.qty, c.qty) AS qty)
    FROM {sql.READINGS} r LEFT JOIN (
        SELECT * FROM reading_corrections
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY meter_id, ts, channel, phase)
    ) c ON (c.meter_id, c.ts, c.channel) = (r.meter_id, r.ts, r.channel)
       AND c.phase IS NOT DISTINCT FROM r.phase)"""
_REVISED_INTERVALS = f"""(
    SELECT w.*, status AS old_status
    FROM {sql.wide_rows(sql.due(_CORRECTED_READINGS))} w JOIN {sql.INTERVALS_WITH_STATUS} USING (meter_id, ts)
    WHERE status != 'accepted')"""

RELEASE_QUARANTINE_SQL = f"""
    SELECT * REPLACE (replace(status, 'accepted', 'released') AS status)
    FROM {sql.assessed(_REVISED_INTERVALS)}"""


def run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a report of each enrolled meter's extraction window and outcome, keyed by run time."""
    tables = ParquetCatalog(spark, data_dir)
    windows_df = materialize(tables.windows(schedule))
    intervals_df = incremental.due_intervals(tables.readings, windows_df)
    keys_df = materialize(
        intervals_df.select(
            *schemas.INTERVAL_KEY, incremental.has_measure_overflow().alias("bad")
        )
    )
    report_df = incremental.build_run_report(
        windows_df, incremental.isolate_failures(keys_df, keys_df["bad"])
    )
    return sync.write_run_report(
        report_df, resolve_output_dir(spark, out_dir), schedule
    )


RUN_REPORT_SQL = f"""
    SELECT meter_id, lo, hi, count(*) FILTER (j.status = 'accepted') AS n_rows,
           count(*) FILTER (j.status != 'accepted') AS n_rejected,
           CASE WHEN n_rejected > 0 THEN 'failed' WHEN n_rows > 0 THEN 'loaded'
                ELSE 'empty' END AS status
    FROM {sql.ranges()} LEFT JOIN {sql.INTERVALS_WITH_STATUS} j USING (meter_id) GROUP BY meter_id, lo, hi"""


def export_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a run's wide rows as CSV to a directory named after the run, and read them back."""
    tables = ParquetCatalog(spark, data_dir, verify=True)
    intervals_df = sync.extract_new_intervals(tables.source, tables.windows(schedule))
    path = csv_export.export_csv(
        intervals_df, resolve_output_dir(spark, out_dir), schedule
    )
    return csv_export.read_export(spark, path)


EXPORT_CSV_SQL = f"""
    SELECT * REPLACE (nullif(plant_number, '') AS plant_number,
                      nullif(contract_account, '') AS contract_account),
           '202306011200' AS folder_label, '202306011215' AS file_label
    FROM {sql.SYNCED_INTERVALS}"""
