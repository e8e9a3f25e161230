"""Plans that run the streaming jobs by replaying stored readings in arrival order."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.operators.dimensions import resolve_meter_codes
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sinks.file_target import FileTarget
from meterflow.sinks.scratch import materialize
from meterflow.sinks.table import Table
from meterflow.sources.files import FEED_SCHEMAS, ParquetCatalog
from meterflow.streaming.energy import HourlyEnergyJob, MeterStatusJob
from meterflow.streaming.inbox import LandingZone, iter_arrival_filters, replay
from meterflow.streaming.intervals import StreamingSyncJob, UpsertIntervalsJob
from meterflow.streaming.readings import IngestReadingsJob, MatchChannelsJob
from meterflow.streaming.voltage import AreaVoltageJob, VoltageAlarmsJob

EARLIER_RUNS = datetime(2023, 5, 31, 18, 7), datetime(2023, 6, 1, 0, 22)


def stream_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the interval sync on both reading streams and return the target table."""
    tables = ParquetCatalog(spark, data_dir, verify=True)
    output_dir = resolve_output_dir(spark, out_dir)
    target = FileTarget(spark, output_dir, tables.checkpoints)
    job = StreamingSyncJob(
        spark, output_dir, lambda: tables.roster, lambda: tables.codes, target
    )
    replay(job, tables, *FEED_SCHEMAS)
    job.sync(schedule)
    return job.result()


STREAM_INTERVALS_SQL = f"SELECT * FROM {sql.SYNCED_INTERVALS}"


def stream_roster_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate three runs of one streaming sync, overwriting its roster and devices between runs.

    The first run uses the main roster and no devices, the second the backfill roster, and the third
    both rosters. Returns the target table with a ``run`` column for the run that wrote each row.
    """
    tables = ParquetCatalog(spark, data_dir, verify=True)
    output_dir = resolve_output_dir(spark, out_dir)
    roster_table = Table(spark, f"{output_dir}/enrolment", schemas.METERS)
    devices_table = Table(spark, f"{output_dir}/devices", schemas.DEVICES)
    landing_zone = LandingZone(spark, f"{output_dir}/inbox")
    target = FileTarget(spark, output_dir, tables.checkpoints)

    def load_meter_codes() -> DataFrame:
        return resolve_meter_codes(
            tables.meter_points, tables.accounts, devices_table.read()
        )

    job = StreamingSyncJob(
        spark, output_dir, roster_table.read, load_meter_codes, target
    )
    run_times = [*EARLIER_RUNS, schedule.clock]
    rosters = (
        tables.roster,
        tables.account_roster,
        tables.roster.union(tables.account_roster),
    )
    key_snapshots = []
    for run_number, run_time, arrival_filter, roster_df in zip(
        (1, 2, 3), run_times, iter_arrival_filters(run_times), rosters
    ):
        roster_table.replace(roster_df)
        devices_table.replace(tables.devices.filter(F.lit(run_number > 1)))
        for feed, schema in FEED_SCHEMAS.items():
            landing_zone.deliver(feed, tables.read(feed, schema).filter(arrival_filter))
        job.run(landing_zone.stream(), [replace(schedule, clock=run_time)])
        key_snapshots.append(
            job.result().select(*schemas.INTERVAL_KEY, F.lit(run_number).alias("run"))
        )

    runs_by_key = reduce(DataFrame.union, key_snapshots).groupBy(schemas.INTERVAL_KEY)
    with_run_df = job.result().join(
        runs_by_key.agg(F.min("run").alias("run")), schemas.INTERVAL_KEY
    )
    return with_run_df.select(*schemas.INTERVALS.names, "run")


def _run_sql(run_time: str, cutoff: str, roster: str, checkpoints: str) -> str:
    received = f"(SELECT * FROM {sql.READINGS} WHERE coalesce(received_at <= '{run_time}', true))"
    enrolled = f"(SELECT DISTINCT meter_id FROM {roster} WHERE meter_id IS NOT NULL)"
    windows = sql.ranges(checkpoints, f"TIMESTAMP '{cutoff}'", enrolled)
    return sql.wide_rows(sql.due(received, windows))


STREAM_ROSTER_CHANGES_SQL = f"""
    WITH either AS (SELECT * FROM roster UNION ALL SELECT * FROM account_roster),
    one AS MATERIALIZED
        {_run_sql("2023-05-31 18:07:00", "2023-05-31 17:45:00", "roster", "checkpoints")},
    after_one AS (SELECT * FROM checkpoints UNION ALL SELECT meter_id, ts FROM one),
    two AS MATERIALIZED
        {_run_sql("2023-06-01 00:22:00", "2023-06-01 00:00:00", "account_roster", "after_one")},
    after_two AS (SELECT * FROM after_one UNION ALL SELECT meter_id, ts FROM two),
    three AS {_run_sql("2023-06-01 12:22:30", "2023-06-01 12:00:00", "either", "after_two")}
    SELECT * REPLACE (NULL::VARCHAR AS plant_number), 1 AS run FROM one
    UNION ALL SELECT *, 2 FROM two UNION ALL SELECT *, 3 FROM three"""


def stream_upsert_intervals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert wide rows as channel readings and revisions arrive."""
    tables = ParquetCatalog(spark, data_dir, verify=True)
    job = UpsertIntervalsJob(
        spark, resolve_output_dir(spark, out_dir), materialize(tables.codes)
    )
    replay(job, tables, *FEED_SCHEMAS)
    return job.result()


STREAM_UPSERT_INTERVALS_SQL = f"SELECT * FROM {sql.wide_rows()}"


def stream_land_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest both streams into one table, dropping duplicates and resends but keeping revisions."""
    job = IngestReadingsJob(spark, resolve_output_dir(spark, out_dir))
    replay(job, ParquetCatalog(spark, data_dir), *FEED_SCHEMAS)
    return job.result()


STREAM_LAND_READINGS_SQL = f"SELECT DISTINCT {sql.READING_COLUMNS} FROM {sql.READINGS}"


def stream_match_channels(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join current and energy readings to find intervals with late or missing energy."""
    job = MatchChannelsJob(spark, resolve_output_dir(spark, out_dir))
    replay(job, ParquetCatalog(spark, data_dir), *FEED_SCHEMAS)
    return job.result()


STREAM_MATCH_CHANNELS_SQL = f"""
    SELECT *, CASE WHEN energy_at IS NULL THEN 'missing'
                   WHEN energy_at > current_at + INTERVAL 15 MINUTE THEN 'late'
                   ELSE 'in_time' END AS status
    FROM (SELECT meter_id, {sql.MINUTE} AS ts, min(received_at) AS current_at FROM phase_readings
          WHERE channel = 'i' AND phase = 0 AND received_at IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT meter_id, {sql.MINUTE} AS ts, min(received_at) AS energy_at
               FROM energy_readings WHERE channel = 'kwh_imp' GROUP BY ALL) USING (meter_id, ts)"""


def stream_hourly_energy(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly imported energy per meter without double-counting resends or revisions."""
    job = HourlyEnergyJob(spark, resolve_output_dir(spark, out_dir))
    replay(job, ParquetCatalog(spark, data_dir), "energy_readings")
    return job.result()


STREAM_HOURLY_ENERGY_SQL = f"""
    SELECT meter_id, date_trunc('hour', slot - INTERVAL 1 MINUTE) AS hour_start,
           count(*) AS n_slots, sum(kwh) AS kwh
    FROM {sql.IMPORT_SERIES} GROUP BY ALL"""


def stream_meter_status(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each enrolled meter's latest energy reading and flag meters that stopped reporting."""
    tables = ParquetCatalog(spark, data_dir)
    job = MeterStatusJob(
        spark, resolve_output_dir(spark, out_dir), tables.roster, schedule.clock
    )
    replay(job, tables, "energy_readings")
    return job.result()


STREAM_METER_STATUS_SQL = f"""
    SELECT *, CASE WHEN last_ts IS NULL THEN 'never'
                   WHEN last_ts < {sql.CLOCK} - INTERVAL 1 HOUR THEN 'silent'
                   ELSE 'live' END AS status
    FROM {sql.ENROLLED_METERS} LEFT JOIN (
        SELECT meter_id, ts AS last_ts, qty AS last_kwh FROM energy_readings
        WHERE channel = 'kwh_imp' AND {sql.IS_USABLE} AND ts <= {sql.CLOCK}
        QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, qty DESC) = 1
    ) USING (meter_id)"""


def stream_area_voltage(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Aggregate voltage per supply area over a one-hour window that slides every 15 minutes."""
    tables = ParquetCatalog(spark, data_dir)
    job = AreaVoltageJob(spark, resolve_output_dir(spark, out_dir), tables.roster)
    replay(job, tables, "phase_readings")
    return job.result()


_VOLTAGES = f"""(
    SELECT DISTINCT meter_id, ts, phase, qty FROM phase_readings
    WHERE channel = 'v' AND phase IN (0, 1, 2) AND {sql.IS_USABLE})"""

STREAM_AREA_VOLTAGE_SQL = f"""
    SELECT {sql.AREA}, window_start, count(*) AS n_readings,
           count(*) FILTER (qty NOT BETWEEN 207 AND 253) AS n_outside,
           min(qty) AS min_v, max(qty) AS max_v, avg(qty) AS mean_v
    FROM (SELECT *, {sql.SLOT} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM {_VOLTAGES})
    LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id) GROUP BY ALL"""


def stream_voltage_alarms(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sessionize voltage breaches into alarms, merging alarms that a late breach connects."""
    job = VoltageAlarmsJob(spark, resolve_output_dir(spark, out_dir))
    replay(job, ParquetCatalog(spark, data_dir), "phase_readings")
    return job.result()


STREAM_VOLTAGE_ALARMS_SQL = f"""
    WITH breaches AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS pause
        FROM {_VOLTAGES} WHERE qty NOT BETWEEN 207 AND 253),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY meter_id ORDER BY ts) AS alarm
        FROM breaches)
    SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT phase)::INT AS n_phases, min(qty) AS min_v, max(qty) AS max_v
    FROM numbered GROUP BY meter_id, alarm"""
