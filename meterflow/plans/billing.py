"""Plans for publishing billing data and restating it after settlement."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import billing
from meterflow.plans import quality, sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sources.files import ParquetCatalog


def publish_billing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = SCHEDULE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish billing days before the run date, imputing missing and implausible values."""
    billing_table = billing.get_billing_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/billing_days"
    )
    readings_df = ParquetCatalog(spark, data_dir, verify=True).energy_readings
    billing.publish_billing_days(readings_df, schedule.clock.date(), billing_table)
    return billing_table.read()


PUBLISH_BILLING_DAYS_SQL = f"""
    WITH judged AS (
        SELECT i.meter_id, i.slot, i.kwh AS raw_kwh,
               CASE WHEN i.kwh < 0 THEN 'negative' WHEN r.meter_id IS NOT NULL THEN 'stuck'
                    WHEN p.meter_id IS NOT NULL THEN 'spike' END AS flaw
        FROM {sql.IMPORT_SERIES} i
        LEFT JOIN ({quality.STUCK_METERS_SQL}) r
            ON r.meter_id = i.meter_id AND i.slot BETWEEN start_slot AND end_slot
        LEFT JOIN ({quality.CONSUMPTION_SPIKES_SQL}) p
            ON p.meter_id = i.meter_id AND p.slot = i.slot),
    grid AS (
        SELECT *, day + to_minutes(unnest(range(15, 1441, 15))) AS slot
        FROM (SELECT DISTINCT meter_id, {sql.SLOT_DAY} AS day FROM judged)
        WHERE day < '2023-06-01'),
    usual AS (
        SELECT meter_id, slot::TIME AS moment, avg(raw_kwh) AS mean
        FROM judged WHERE flaw IS NULL GROUP BY ALL)
    SELECT meter_id, day, slot, raw_kwh, if(raw_kwh IS NULL, 'missing', flaw) AS fault,
           if(fault IS NULL, raw_kwh::DOUBLE, mean) AS kwh,
           CASE WHEN fault IS NULL THEN 'measured' WHEN mean IS NULL THEN 'open'
                ELSE 'estimated' END AS quality
    FROM (SELECT *, slot::TIME AS moment FROM grid)
    LEFT JOIN judged USING (meter_id, slot) LEFT JOIN usual USING (meter_id, moment)"""


def restate_daily_energy(
    spark: SparkSession, data_dir: str, *, settlement_hour: float = 2
) -> DataFrame:
    """Return the daily totals changed by late-arriving or revised readings after settlement."""
    readings_df = ParquetCatalog(spark, data_dir).energy_readings
    return billing.restate_daily_energy(readings_df, timedelta(hours=settlement_hour))


RESTATE_DAILY_ENERGY_SQL = f"""
    SELECT meter_id, {sql.SLOT_DAY} AS day, count(*) - count(settled) AS n_late,
           count(*) FILTER (settled != kwh) AS n_revised,
           coalesce(sum(settled), 0) AS settled_kwh,
           coalesce(sum(kwh) FILTER (settled IS NULL), 0) AS late_kwh,
           sum(kwh) - settled_kwh - late_kwh AS revised_kwh, sum(kwh) AS final_kwh
    FROM {sql.IMPORT_SERIES} LEFT JOIN (
        SELECT meter_id, slot, max(qty) AS settled
        FROM (SELECT *, {sql.SLOT} AS slot FROM energy_readings)
        WHERE channel = 'kwh_imp' AND {sql.IS_USABLE}
          AND coalesce(received_at <= {sql.SLOT_DAY} + INTERVAL 26 HOUR, true)
        GROUP BY ALL
    ) USING (meter_id, slot)
    GROUP BY 1, 2 HAVING n_late + n_revised > 0"""
