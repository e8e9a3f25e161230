"""Plans for rebuilding, repairing and auditing the wide interval table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics import target_audit
from meterflow.jobs import maintenance
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sinks.file_target import FileTarget, interval_table
from meterflow.sinks.table import Table
from meterflow.sources.files import ParquetCatalog

RELOAD_FIRST = datetime(2023, 5, 31, 0, 15)
RELOAD_LAST = datetime(2023, 6, 1, 6, 0)


def _open_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[ParquetCatalog, Table]:
    """Return the catalog and the wide table under ``out_dir``, seeded with the stored intervals."""
    catalog = ParquetCatalog(spark, data_dir, verify=True)
    target = FileTarget(spark, resolve_output_dir(spark, out_dir))
    return catalog, target.intervals.start_with(catalog.stored_intervals)


def assemble_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the wide table from the source."""
    target = FileTarget(spark, resolve_output_dir(spark, out_dir))
    source = ParquetCatalog(spark, data_dir, verify=True).source
    return maintenance.rebuild_target(source, target.intervals)


ASSEMBLE_INTERVALS_SQL = f"SELECT * FROM {sql.wide_rows()}"


def reload_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ts: datetime = RELOAD_FIRST,
    end_ts: datetime = RELOAD_LAST,
    out_dir: str | None = None,
) -> DataFrame:
    """Reload an inclusive time range and return the target with the reloaded rows flagged."""
    catalog, target = _open_tables(spark, data_dir, out_dir)
    maintenance.reload_time_range(
        catalog.source, catalog.roster, target, start_ts, end_ts
    )
    return maintenance.flag_reloaded_rows(
        target.read(), catalog.roster, start_ts, end_ts
    )


_RELOAD_PREDICATE = f"ts BETWEEN '{RELOAD_FIRST}' AND '{RELOAD_LAST}' AND meter_id IN {sql.ENROLLED_METERS}"

RELOAD_TIME_RANGE_SQL = f"""
    SELECT *, false AS reloaded FROM stored_intervals WHERE NOT ({_RELOAD_PREDICATE})
    UNION ALL SELECT *, true FROM {sql.wide_rows()} WHERE {_RELOAD_PREDICATE}"""


def repair_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert rows changed by late-arriving or revised readings, up to each meter's checkpoint."""
    catalog, target = _open_tables(spark, data_dir, out_dir)
    return maintenance.repair_intervals(
        catalog.source, catalog.checkpoints, target, since
    )


_MEASURES_DIFFER = " OR ".join(
    f"s.{name} IS DISTINCT FROM w.{name}" for name in schemas.MEASURES
)
_STORED_KEY_LOOKUP = (
    "FROM stored_intervals s WHERE s.meter_id = w.meter_id AND s.ts = w.ts"
)

REPAIR_INTERVALS_SQL = f"""
    SELECT * FROM (
        SELECT w.*, CASE WHEN NOT EXISTS (SELECT 1 {_STORED_KEY_LOOKUP}) THEN 'insert'
                         WHEN EXISTS (SELECT 1 {_STORED_KEY_LOOKUP} AND ({_MEASURES_DIFFER})) THEN 'update'
                    END AS action
        FROM {sql.wide_rows()} w JOIN {sql.LATEST_CHECKPOINTS} USING (meter_id)
        WHERE ts <= last_ts)
    WHERE action IS NOT NULL"""


def deduplicate_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the monthly tables into one table partitioned by year and month."""
    stored_df = ParquetCatalog(spark, data_dir, verify=True).stored_intervals
    compacted_table = interval_table(
        spark, resolve_output_dir(spark, out_dir), n_copies=schemas.LONG
    )
    maintenance.deduplicate_intervals(stored_df, compacted_table)
    columns = [*schemas.INTERVALS.names, "period_year", "period_month", "n_copies"]
    return compacted_table.read_partitioned().selectExpr(*columns)


DEDUPLICATE_INTERVALS_SQL = f"""
    SELECT meter_id, min(plant_number) AS plant_number,
           {", ".join(f"max({name}) AS {name}" for name in schemas.MEASURES)},
           ts, min(contract_account) AS contract_account, {sql.PERIOD}, count(*) AS n_copies
    FROM stored_intervals GROUP BY meter_id, ts"""


def archive_expired_months(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    retention_months: int = 12,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Archive expired months and return the target and archive rows, labeled by ``store``."""
    target_dir = resolve_output_dir(spark, out_dir)
    _, target = _open_tables(spark, data_dir, target_dir)
    archive = interval_table(spark, archive_dir or f"{target_dir}/archive")
    maintenance.archive_expired_months(
        target, archive, schedule.clock, retention_months
    )
    retained_df = target.read_partitioned().selectExpr("*", "'target' AS store")
    return retained_df.union(archive.read_partitioned().selectExpr("*", "'archive'"))


ARCHIVE_EXPIRED_MONTHS_SQL = f"""
    SELECT *, {sql.PERIOD}, if(ts < '2022-07-01 00:01:00', 'archive', 'target') AS store
    FROM stored_intervals"""


def backfill_interval_codes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill plant numbers and accounts that were null at load time, keeping existing values."""
    catalog, target = _open_tables(spark, data_dir, out_dir)
    return maintenance.backfill_interval_codes(target, catalog.codes)


BACKFILL_INTERVAL_CODES_SQL = f"""
    SELECT meter_id, coalesce(s.plant_number, source_plant) AS plant_number, {sql.MEASURES}, ts,
           coalesce(s.contract_account, source_account) AS contract_account,
           (s.plant_number IS NULL AND source_plant IS NOT NULL)
               OR (s.contract_account IS NULL AND source_account IS NOT NULL) AS changed
    FROM stored_intervals s
    LEFT JOIN {sql.METER_PLANT_NUMBERS} USING (meter_id)
    LEFT JOIN {sql.METER_ACCOUNTS} USING (meter_id)"""


def rebuild_checkpoints(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the checkpoints from the stored rows and compare them with the previous ones."""
    catalog = ParquetCatalog(spark, data_dir, verify=True)
    checkpoint_table = FileTarget(spark, resolve_output_dir(spark, out_dir)).checkpoints
    return maintenance.rebuild_checkpoints(
        catalog.stored_intervals, catalog.checkpoints, checkpoint_table
    )


REBUILD_CHECKPOINTS_SQL = f"""
    SELECT meter_id, date_trunc('minute', last_ts) AS old_ts, stored_ts,
           CASE WHEN stored_ts IS NULL THEN 'no_rows' WHEN old_ts IS NULL THEN 'no_checkpoint'
                WHEN old_ts < stored_ts THEN 'behind' WHEN old_ts > stored_ts THEN 'ahead'
                ELSE 'level' END AS status
    FROM {sql.LATEST_CHECKPOINTS}
    FULL JOIN (SELECT meter_id, max({sql.MINUTE}) AS stored_ts FROM stored_intervals GROUP BY ALL)
        USING (meter_id)"""


def reconcile_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and target per meter and day."""
    catalog = ParquetCatalog(spark, data_dir)
    return target_audit.reconcile_target(
        catalog.phase_readings, catalog.stored_intervals
    )


RECONCILE_TARGET_SQL = f"""
    SELECT meter_id, (ts - INTERVAL 1 MINUTE)::DATE AS day,
           count(*) FILTER (n_stored IS NULL) AS n_source_only,
           count(*) FILTER (n_read IS NULL) AS n_target_only,
           count(n_read + n_stored) FILTER (qty IS NOT DISTINCT FROM i_a) AS n_equal,
           count(n_read + n_stored) FILTER (qty IS DISTINCT FROM i_a) AS n_different,
           coalesce(sum(n_stored - 1), 0)::BIGINT AS n_surplus_rows
    FROM (SELECT meter_id, {sql.MINUTE} AS ts, max(qty) AS qty, count(*) AS n_read
          FROM phase_readings WHERE channel = 'i' AND phase = 0 GROUP BY ALL)
    FULL JOIN (SELECT meter_id, {sql.MINUTE} AS ts, max(i_a) AS i_a, count(*) AS n_stored
               FROM stored_intervals GROUP BY ALL) USING (meter_id, ts)
    GROUP BY ALL"""


def merge_energy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored wide rows and recent readings into a long-format energy history per meter."""
    catalog = ParquetCatalog(spark, data_dir)
    return target_audit.merge_energy_history(
        catalog.energy_readings, catalog.stored_intervals
    )


MERGE_ENERGY_HISTORY_SQL = f"""
    SELECT meter_id, {sql.MINUTE} AS ts, channel, qty, origin
    FROM (SELECT meter_id, ts, channel, qty, 'source' AS origin FROM energy_readings
          UNION ALL
          SELECT meter_id, ts, channel, qty, 'target'
          FROM stored_intervals UNPIVOT (qty FOR channel IN {sql.ENERGY_CHANNELS}))
    WHERE channel IN {sql.ENERGY_CHANNELS} AND {sql.IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, {sql.MINUTE}, channel ORDER BY origin, qty DESC) = 1"""


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's stored intervals on each month's last day and flag closed months."""
    return target_audit.check_month_end_close(
        ParquetCatalog(spark, data_dir).stored_intervals
    )


MONTH_END_CLOSE_SQL = f"""
    SELECT *, EXISTS (SELECT 1 FROM stored_intervals s WHERE s.meter_id = d.meter_id
                      AND {sql.MINUTE} = month_end + INTERVAL 1 DAY) AS closed
    FROM (SELECT meter_id, ts::DATE AS month_end, count(DISTINCT {sql.MINUTE}) AS n_intervals,
                 max({sql.MINUTE}) AS last_ts
          FROM stored_intervals WHERE ts::DATE = last_day(ts) GROUP BY ALL) d"""
