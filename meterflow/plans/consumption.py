"""Plans that compute energy and demand metrics for billing and network planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics import consumption, series
from meterflow.plans import sql
from meterflow.sources.files import ParquetCatalog


def energy_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's four energy channels by hour, day and month."""
    return consumption.compute_energy_rollups(
        ParquetCatalog(spark, data_dir).energy_readings
    )


_CHANNEL_SUMS = ", ".join(
    f"sum(qty) FILTER (channel = '{name}') AS {name}"
    for name in schemas.ENERGY_CHANNELS
)

ENERGY_ROLLUPS_SQL = f"""
    SELECT meter_id, grain, date_trunc(grain, slot - INTERVAL 1 MINUTE) AS period_start,
           count(DISTINCT slot) AS n_slots, {_CHANNEL_SUMS}
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {sql.ENERGY_SLOTS})
    WHERE channel IN {sql.ENERGY_CHANNELS} GROUP BY ALL"""


def monthly_account_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy import, export and coincident peak demand per contract account."""
    catalog = ParquetCatalog(spark, data_dir)
    return consumption.compute_monthly_account_energy(
        catalog.energy_readings, catalog.meter_points, catalog.accounts
    )


MONTHLY_ACCOUNT_ENERGY_SQL = f"""
    SELECT source_account AS contract_account, {sql.SLOT_MONTH} AS month,
           count(DISTINCT meter_id) AS n_meters,
           sum(qty) FILTER (channel = 'kwh_imp') AS kwh_imp,
           sum(qty) FILTER (channel = 'kwh_exp') AS kwh_exp, 4 * max(joint)::DOUBLE AS peak_kw,
           first(slot ORDER BY joint DESC, slot) FILTER (joint IS NOT NULL) AS peak_slot
    FROM (SELECT *, sum(qty) FILTER (channel = 'kwh_imp')
                    OVER (PARTITION BY source_account, slot) AS joint
          FROM {sql.ENERGY_SLOTS} LEFT JOIN {sql.METER_ACCOUNTS} USING (meter_id)
          WHERE channel IN ('kwh_imp', 'kwh_exp'))
    GROUP BY ALL"""


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly 15-minute and rolling-hour peak demand and load factor."""
    return consumption.compute_peak_demand(
        ParquetCatalog(spark, data_dir).energy_readings
    )


PEAK_DEMAND_SQL = f"""
    SELECT meter_id, month, 4 * max(kwh)::DOUBLE AS peak_kw,
           first(slot ORDER BY kwh DESC, slot) AS peak_slot, max(hour_kwh)::DOUBLE AS hour_peak_kw,
           4 * avg(kwh) AS mean_kw, if(peak_kw > 0, mean_kw / peak_kw, NULL) AS load_factor
    FROM (SELECT *, {sql.SLOT_MONTH} AS month,
                 if(lag(slot, 3) OVER w = slot - INTERVAL 45 MINUTE,
                    kwh + lag(kwh) OVER w + lag(kwh, 2) OVER w + lag(kwh, 3) OVER w,
                    NULL) AS hour_kwh
          FROM {sql.IMPORT_SERIES} WINDOW w AS (PARTITION BY meter_id, month ORDER BY slot))
    GROUP BY meter_id, month"""


def time_of_use_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's monthly imported energy and demand into peak and off-peak hours."""
    return consumption.compute_time_of_use_energy(
        ParquetCatalog(spark, data_dir).energy_readings
    )


TIME_OF_USE_ENERGY_SQL = f"""
    SELECT meter_id, {sql.SLOT_MONTH} AS month,
           if(isodow(slot) <= 5 AND slot::TIME > '09:00' AND slot::TIME <= '22:00',
              'peak', 'off_peak') AS band,
           count(*) AS n_slots, sum(kwh) AS kwh, 4 * max(kwh)::DOUBLE AS max_kw
    FROM {sql.IMPORT_SERIES} GROUP BY ALL"""


def area_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supply area's 15-minute load curve of imported and exported power."""
    catalog = ParquetCatalog(spark, data_dir)
    return consumption.compute_area_load_curve(catalog.energy_readings, catalog.roster)


AREA_LOAD_CURVE_SQL = f"""
    SELECT {sql.AREA}, slot, count(DISTINCT meter_id) AS n_meters,
           count(*) FILTER (channel = 'kwh_exp' AND qty > 0) AS n_exporting,
           4 * sum(if(channel = 'kwh_imp', qty, 0))::DOUBLE AS import_kw,
           4 * sum(if(channel = 'kwh_exp', qty, 0))::DOUBLE AS export_kw
    FROM {sql.ENERGY_SLOTS} LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id)
    WHERE channel IN ('kwh_imp', 'kwh_exp') GROUP BY ALL"""


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet-wide peak interval of each month and each meter's share of that demand."""
    return consumption.compute_coincident_peak(
        ParquetCatalog(spark, data_dir).energy_readings
    )


COINCIDENT_PEAK_SQL = f"""
    WITH imports AS (SELECT *, {sql.SLOT_MONTH} AS month FROM {sql.IMPORT_SERIES}),
    peaks AS (
        SELECT month, slot AS peak_slot, 4 * sum(kwh)::DOUBLE AS fleet_kw
        FROM imports GROUP BY month, slot
        QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(kwh) DESC, slot) = 1)
    SELECT meter_id, month, peak_slot, fleet_kw,
           4 * (max(kwh) FILTER (slot = peak_slot))::DOUBLE AS coincident_kw,
           4 * max(kwh)::DOUBLE AS own_peak_kw, coincident_kw / nullif(fleet_kw, 0) AS share
    FROM imports JOIN peaks USING (month) GROUP BY meter_id, month, peak_slot, fleet_kw"""


def top_consumers(spark: SparkSession, data_dir: str, *, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` meters by imported energy for each area and month."""
    catalog = ParquetCatalog(spark, data_dir)
    return consumption.rank_top_consumers(
        catalog.energy_readings, catalog.roster, top_n
    )


TOP_CONSUMERS_SQL = f"""
    SELECT area, month,
           (row_number() OVER (PARTITION BY area, month ORDER BY kwh DESC, meter_id))::INT AS place,
           meter_id, kwh
    FROM (SELECT {sql.AREA}, {sql.SLOT_MONTH} AS month, meter_id, sum(kwh) AS kwh
          FROM {sql.IMPORT_SERIES} LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id) GROUP BY ALL)
    QUALIFY place <= 10"""


def typical_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tariff's weekday and weekend load profiles as mean and percentile demand."""
    catalog = ParquetCatalog(spark, data_dir)
    return consumption.compute_load_profiles(catalog.energy_readings, catalog.roster)


_DEMAND_PERCENTILES = ", ".join(
    f"4 * list(kwh ORDER BY kwh)[ceil({p} * count(*) / 100)::INT]::DOUBLE AS p{p}_kw"
    for p in (10, 50, 90)
)

TYPICAL_LOAD_PROFILES_SQL = f"""
    SELECT coalesce(class, 'unknown') AS tariff,
           if(isodow(began) > 5, 'weekend', 'weekday') AS day_type,
           (hour(began) * 4 + minute(began) // 15)::INT AS quarter_of_day,
           count(*) AS n_values, 4 * avg(kwh) AS mean_kw, {_DEMAND_PERCENTILES}
    FROM (SELECT *, slot - INTERVAL 15 MINUTE AS began FROM {sql.IMPORT_SERIES})
    LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id) GROUP BY 1, 2, 3"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate energy gaps of up to two hours per meter and flag the new rows as estimated."""
    return series.interpolate_short_gaps(
        ParquetCatalog(spark, data_dir).energy_readings
    )


FILL_SHORT_GAPS_SQL = f"""
    WITH pairs AS (
        SELECT meter_id, slot, kwh::DOUBLE AS kwh, (lead(kwh) OVER w)::DOUBLE AS next_kwh,
               date_diff('minute', slot, lead(slot) OVER w) AS span
        FROM {sql.IMPORT_SERIES} WINDOW w AS (PARTITION BY meter_id ORDER BY slot))
    SELECT meter_id, slot, kwh, false AS estimated FROM pairs
    UNION ALL
    SELECT meter_id, slot + to_minutes(part), kwh + (next_kwh - kwh) * part / span, true
    FROM (SELECT *, unnest(range(15, span, 15)) AS part FROM pairs WHERE span <= 135)"""


def smooth_load(spark: SparkSession, data_dir: str, *, alpha: float = 0.2) -> DataFrame:
    """Apply exponential smoothing to each meter's full consumption history."""
    return series.smooth_load(ParquetCatalog(spark, data_dir).energy_readings, alpha)
