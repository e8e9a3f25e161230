"""Read-only plans for the individual sync steps, used to preview or debug a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics import late_arrivals
from meterflow.functions.clock import floor_minute
from meterflow.jobs.sync import extract_new_intervals
from meterflow.operators import incremental, reshape
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE
from meterflow.schedule import Schedule
from meterflow.sources.files import ParquetCatalog


def roster_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join roster rows with a non-null meter ID to each meter's latest checkpoint."""
    tables = ParquetCatalog(spark, data_dir)
    return incremental.join_roster_checkpoints(tables.roster, tables.checkpoints)


ROSTER_CHECKPOINTS_SQL = f"""
    SELECT * FROM roster LEFT JOIN {sql.LATEST_CHECKPOINTS} USING (meter_id)
    WHERE meter_id IS NOT NULL"""


def checkpoint_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest checkpoint for each meter, truncated to the minute."""
    latest_df = incremental.get_latest_checkpoints(
        ParquetCatalog(spark, data_dir).checkpoints
    )
    return latest_df.withColumn("last_ts", floor_minute("last_ts"))


CHECKPOINT_PER_METER_SQL = f"""
    SELECT meter_id, date_trunc('minute', last_ts) AS last_ts FROM {sql.LATEST_CHECKPOINTS}"""


def default_checkpoint(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Return each enrolled meter's checkpoint, falling back to the default start."""
    tables = ParquetCatalog(spark, data_dir)
    return incremental.resolve_checkpoints(tables.roster, tables.checkpoints, schedule)


DEFAULT_CHECKPOINT_SQL = f"""
    SELECT meter_id, is_new, lo - INTERVAL 15 MINUTE AS last_ts FROM {sql.ranges()}"""


def extraction_windows(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Return each enrolled meter's extraction window, with counts of slots and rows ready to load."""
    tables = ParquetCatalog(spark, data_dir)
    return incremental.compute_backlog(tables.phase_readings, tables.windows(schedule))


EXTRACTION_WINDOWS_SQL = f"""
    SELECT w.*, len(generate_series(hi, lo, -INTERVAL 15 MINUTE)) AS n_slots,
           (SELECT count(DISTINCT {sql.MINUTE}) FROM phase_readings r
            WHERE r.meter_id = w.meter_id AND channel = 'i' AND phase = 0
              AND ts BETWEEN lo AND hi) AS n_ready
    FROM {sql.ranges()} w"""


def readings_in_window(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Filter the readings of all channels to each meter's extraction window."""
    tables = ParquetCatalog(spark, data_dir)
    readings_df = tables.readings.select(schemas.READINGS.names)
    return incremental.filter_readings_in_window(readings_df, tables.windows(schedule))


READINGS_IN_WINDOW_SQL = f"SELECT {sql.READING_COLUMNS} FROM {sql.due()}"


def classify_readings(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Classify each reading as ``late``, ``due``, ``pending`` or ``not_enrolled``."""
    tables = ParquetCatalog(spark, data_dir)
    return incremental.classify_readings(tables.readings, tables.windows(schedule))


CLASSIFY_READINGS_SQL = f"""
    SELECT {sql.READING_COLUMNS},
           CASE WHEN lo IS NULL THEN 'not_enrolled' WHEN ts < lo THEN 'late'
                WHEN ts > hi THEN 'pending' ELSE 'due' END AS status
    FROM {sql.READINGS} LEFT JOIN {sql.ranges()} USING (meter_id)"""


def project_intervals(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Project a run's rows to the database schema: five measures as text and nine as doubles."""
    tables = ParquetCatalog(spark, data_dir)
    intervals_df = extract_new_intervals(tables.source, tables.windows(schedule))
    return reshape.project_intervals(intervals_df, as_text=True)


PROJECT_INTERVALS_SQL = f"SELECT {sql.DATABASE_COLUMNS} FROM {sql.SYNCED_INTERVALS}"


def high_water_marks(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Return the timestamp of the latest interval that a run would load for each meter."""
    tables = ParquetCatalog(spark, data_dir)
    due_keys_df = incremental.get_due_keys(
        tables.phase_readings, tables.windows(schedule)
    )
    return incremental.compute_high_water_marks(due_keys_df)


HIGH_WATER_MARKS_SQL = f"SELECT * FROM {sql.HIGH_WATER_MARKS}"


def find_missed_late_intervals(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Find late-arriving intervals that a sync running every 15 minutes would permanently miss."""
    tables = ParquetCatalog(spark, data_dir)
    return late_arrivals.simulate_late_arrival_losses(
        tables.phase_readings, tables.roster, schedule
    )


def lag_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intervals that would be ready and complete at run time for each candidate lag."""
    return late_arrivals.compute_lag_tradeoff(ParquetCatalog(spark, data_dir).readings)


LAG_TRADEOFF_SQL = f"""
    WITH cells AS (
        SELECT meter_id, {sql.MINUTE} AS ts, channel, phase, min(received_at) AS arrived
        FROM {sql.READINGS} WHERE {sql.IN_WIDE_ROW} GROUP BY ALL),
    intervals AS (
        SELECT ts, min(arrived) FILTER (channel = 'i' AND phase = 0) AS ready,
               max(arrived) AS whole, unnest({list(late_arrivals.CANDIDATE_LAGS)}) AS lag_minutes
        FROM cells GROUP BY meter_id, ts HAVING ready IS NOT NULL)
    SELECT (ts - INTERVAL 1 MINUTE)::DATE AS day, lag_minutes, count(*) AS n_intervals,
           count(*) FILTER (ready <= run) AS n_ready, count(*) FILTER (whole <= run) AS n_complete
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts + to_minutes(lag_minutes + 14)) AS run
          FROM intervals)
    GROUP BY ALL"""
