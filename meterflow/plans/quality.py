"""Plans that run data quality checks on the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import reading_quality
from meterflow.jobs.screening import screen_readings
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sources.files import ParquetCatalog


def validate_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Split readings into clean and quarantine tables; return the quarantined rows with reasons."""
    catalog = ParquetCatalog(spark, data_dir, verify=True)
    path = f"{resolve_output_dir(spark, out_dir)}/screened_readings"
    return screen_readings(
        catalog.readings, catalog.meter_points, schedule.clock, path
    ).quarantine


VALIDATE_READINGS_SQL = f"""
    SELECT * FROM (
        SELECT {sql.READING_COLUMNS},
               CASE WHEN qty IS NULL THEN 'null_qty'
                    WHEN NOT {sql.IS_USABLE} THEN 'overflow'
                    WHEN qty < 0 AND channel NOT IN ('ang', 'pf') THEN 'negative'
                    WHEN ts > {sql.CLOCK} THEN 'future'
                    WHEN minute(ts) NOT IN (0, 15, 30, 45) THEN 'off_grid'
                    WHEN meter_id NOT IN (SELECT meter_id FROM meter_points) THEN 'unknown_meter'
               END AS reason
        FROM {sql.READINGS})
    WHERE reason IS NOT NULL"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values, showing if the sync picks the latest."""
    return reading_quality.find_conflicting_readings(
        ParquetCatalog(spark, data_dir).readings
    )


CONFLICTING_READINGS_SQL = f"""
    SELECT meter_id, {sql.MINUTE} AS ts, channel, phase, count(*) AS n_rows,
           count(DISTINCT qty) AS n_values, min(qty) AS min_qty, max(qty) AS max_qty,
           first(qty ORDER BY received_at DESC NULLS LAST, qty DESC) AS latest_qty
    FROM {sql.READINGS} WHERE qty IS NOT NULL GROUP BY ALL HAVING n_values > 1"""


def hidden_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped from the wide table because a prerequisite reading is missing."""
    return reading_quality.audit_dropped_readings(
        ParquetCatalog(spark, data_dir).readings
    )


HIDDEN_READINGS_SQL = f"""
    WITH cells AS (
        SELECT DISTINCT meter_id, {sql.MINUTE} AS ts, channel, phase FROM {sql.READINGS}
        WHERE {sql.IN_WIDE_ROW}),
    seen AS (
        SELECT *, list(concat(channel, phase)) OVER (PARTITION BY meter_id, ts) AS names FROM cells)
    SELECT meter_id, channel,
           CASE WHEN 'i0' NOT IN names THEN 'no_current'
                WHEN channel = 'v' AND 'v0' NOT IN names THEN 'no_voltage'
                WHEN channel IN ('ang', 'kvarh_imp', 'kvarh_exp') AND 'ang0' NOT IN names
                    THEN 'no_angle'
                WHEN suffix(channel, 'exp') AND replace(channel, 'exp', 'imp') NOT IN names
                    THEN 'no_import'
                ELSE 'shown' END AS cause,
           count(*) AS n_cells, min(ts) AS first_ts, max(ts) AS last_ts
    FROM seen GROUP BY ALL"""


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intervals received (out of 96) per enrolled meter and day, including zeros."""
    catalog = ParquetCatalog(spark, data_dir)
    return reading_quality.compute_daily_completeness(catalog.readings, catalog.roster)


DAILY_COMPLETENESS_SQL = f"""
    WITH slots AS (
        SELECT *, {sql.SLOT_DAY} AS day
        FROM (SELECT DISTINCT meter_id, {sql.SLOT} AS slot, 1 AS e FROM energy_readings
              WHERE channel = 'kwh_imp' AND qty IS NOT NULL)
        FULL JOIN (SELECT DISTINCT meter_id, {sql.SLOT} AS slot, 1 AS c FROM phase_readings
                   WHERE channel = 'i' AND phase = 0 AND qty IS NOT NULL) USING (meter_id, slot))
    SELECT meter_id, day, count(e) AS n_energy, count(c) AS n_current, count(e + c) AS n_both,
           count(e) / 96 AS completeness
    FROM (SELECT meter_id, unnest((SELECT list(DISTINCT day) FROM slots)) AS day
          FROM {sql.ENROLLED_METERS})
    LEFT JOIN slots USING (meter_id, day) GROUP BY ALL"""


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each meter's energy series so that the missing intervals can be re-read."""
    return reading_quality.find_interval_gaps(
        ParquetCatalog(spark, data_dir).energy_readings
    )


INTERVAL_GAPS_SQL = f"""
    SELECT meter_id, slot + INTERVAL 15 MINUTE AS gap_start,
           lead(slot) OVER (PARTITION BY meter_id ORDER BY slot) - INTERVAL 15 MINUTE AS gap_end,
           date_diff('minute', slot, gap_end) // 15 AS n_missing
    FROM (SELECT DISTINCT meter_id, {sql.SLOT} AS slot FROM energy_readings
          WHERE channel = 'kwh_imp' AND qty IS NOT NULL)
    QUALIFY n_missing > 0"""


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clock skew per meter: offsets from 15-minute boundaries and future timestamps."""
    return reading_quality.compute_clock_offsets(
        ParquetCatalog(spark, data_dir).readings
    )


CLOCK_OFFSETS_SQL = f"""
    SELECT meter_id, count(*) AS n_times, count(*) FILTER (off_by > 0) AS n_off_grid,
           list(off_by ORDER BY off_by)[(count(*) + 1) // 2] AS median_offset,
           max(off_by) AS max_offset, count(*) FILTER (ts > earliest) AS n_ahead
    FROM (SELECT meter_id, ts, (minute(ts) % 15 * 60 + second(ts))::INT AS off_by,
                 min(received_at) AS earliest
          FROM {sql.READINGS} GROUP BY ALL)
    GROUP BY meter_id"""


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that report the same non-zero energy for two hours or longer."""
    return reading_quality.find_stuck_meters(
        ParquetCatalog(spark, data_dir).energy_readings
    )


STUCK_METERS_SQL = f"""
    WITH marked AS (
        SELECT *, lag(slot) OVER w + INTERVAL 15 MINUTE = slot AND lag(kwh) OVER w = kwh AS goes_on
        FROM {sql.IMPORT_SERIES} WINDOW w AS (PARTITION BY meter_id ORDER BY slot))
    SELECT meter_id, min(slot) AS start_slot, max(slot) AS end_slot, count(*) AS n_slots, kwh
    FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY meter_id ORDER BY slot) AS run
          FROM marked)
    GROUP BY meter_id, run, kwh HAVING n_slots >= 8 AND kwh != 0"""


def consumption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals whose energy is far above the median of the surrounding two-hour window."""
    return reading_quality.find_consumption_spikes(
        ParquetCatalog(spark, data_dir).energy_readings
    )


CONSUMPTION_SPIKES_SQL = f"""
    SELECT meter_id, slot, kwh, around[(len(around) + 1) // 2] AS typical_kwh,
           len(around) AS n_neighbours
    FROM (SELECT *, list_sort(list(kwh) OVER (
                        PARTITION BY meter_id ORDER BY slot
                        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING
                        EXCLUDE CURRENT ROW)) AS around
          FROM {sql.IMPORT_SERIES})
    WHERE n_neighbours >= 4 AND typical_kwh > 0 AND kwh > 5 * typical_kwh"""
