"""Plans for power factor, phase imbalance, voltage and harmonic distortion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import power_quality
from meterflow.plans import sql
from meterflow.sources.files import ParquetCatalog

_PHASE_SLOTS = f"(SELECT * FROM {sql.SLOT_VALUES} WHERE phase IN (0, 1, 2))"


def daily_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily power factor from its active and reactive energy."""
    return power_quality.compute_daily_power_factor(
        ParquetCatalog(spark, data_dir).energy_readings
    )


DAILY_POWER_FACTOR_SQL = f"""
    SELECT *, kwh / nullif(sqrt(pow(kwh, 2) + pow(kvarh, 2)), 0) AS power_factor
    FROM (SELECT meter_id, {sql.SLOT_DAY} AS day, count(*) AS n_slots,
                 sum(kwh) AS kwh, sum(qty) AS kvarh
          FROM {sql.IMPORT_SERIES} JOIN {sql.ENERGY_SLOTS} USING (meter_id, slot)
          WHERE channel = 'kvarh_imp' GROUP BY ALL)"""


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-phase current and voltage imbalance per meter and day."""
    return power_quality.compute_phase_imbalance(
        ParquetCatalog(spark, data_dir).phase_readings
    )


PHASE_IMBALANCE_SQL = f"""
    SELECT meter_id, channel, {sql.SLOT_DAY} AS day, count(*) AS n_slots,
           avg(imbalance) AS mean_imbalance, max(imbalance) AS max_imbalance
    FROM (SELECT meter_id, channel, slot,
                 greatest(max(qty) - avg(qty), avg(qty) - min(qty)) / avg(qty) AS imbalance
          FROM {_PHASE_SLOTS} WHERE channel IN ('i', 'v')
          GROUP BY ALL HAVING count(*) = 3 AND sum(qty) > 0)
    GROUP BY ALL"""


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voltage loss, undervoltage and overvoltage events per meter and phase."""
    return power_quality.find_voltage_excursions(
        ParquetCatalog(spark, data_dir).phase_readings
    )


VOLTAGE_EXCURSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, CASE WHEN qty < 23 THEN 'lost' WHEN qty < 207 THEN 'low'
                       WHEN qty > 253 THEN 'high' END AS kind,
               (lag(slot) OVER w + INTERVAL 15 MINUTE = slot AND lag(kind) OVER w = kind) AS goes_on
        FROM {_PHASE_SLOTS} WHERE channel = 'v'
        WINDOW w AS (PARTITION BY meter_id, phase ORDER BY slot))
    SELECT meter_id, phase, min(slot) AS start_slot, max(slot) AS end_slot, kind,
           count(*) AS n_slots, min(qty) AS min_v, max(qty) AS max_v
    FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY meter_id, phase ORDER BY slot) AS run
          FROM marked)
    WHERE kind IS NOT NULL GROUP BY meter_id, phase, run, kind"""


def supply_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outage frequency (SAIFI) and duration (SAIDI) per area and month."""
    catalog = ParquetCatalog(spark, data_dir)
    return power_quality.compute_supply_reliability(
        catalog.phase_readings, catalog.roster
    )


SUPPLY_RELIABILITY_SQL = f"""
    WITH slots AS (
        SELECT meter_id, slot, max(qty) < 23 AS is_off
        FROM {_PHASE_SLOTS} WHERE channel = 'v' GROUP BY ALL),
    before AS (SELECT meter_id, slot + INTERVAL 15 MINUTE AS slot, is_off AS was_off FROM slots)
    SELECT {sql.AREA}, {sql.SLOT_MONTH} AS month, count(DISTINCT meter_id) AS n_meters,
           count(DISTINCT meter_id) FILTER (is_off) AS n_affected,
           count(*) FILTER (is_off AND was_off IS NOT TRUE) AS n_interruptions,
           15 * count(*) FILTER (is_off) AS minutes_off,
           n_interruptions / n_meters AS saifi, minutes_off / n_meters AS saidi_minutes
    FROM slots LEFT JOIN before USING (meter_id, slot) LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id)
    GROUP BY 1, 2"""


def harmonic_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the weekly 95th percentile of current and voltage THD against the limits."""
    return power_quality.check_harmonic_compliance(
        ParquetCatalog(spark, data_dir).phase_readings
    )


HARMONIC_COMPLIANCE_SQL = f"""
    SELECT meter_id, channel, phase, date_trunc('week', {sql.SLOT_DAY})::DATE AS week_start,
           count(*) AS n_slots, count(*) FILTER (qty > if(channel = 'thdv', 5, 20)) AS n_over,
           list(qty ORDER BY qty)[ceil(95 * count(*) / 100)::INT] AS p95,
           p95 <= if(channel = 'thdv', 5, 20) AS compliant
    FROM {_PHASE_SLOTS} WHERE channel IN ('thdv', 'thdi') GROUP BY 1, 2, 3, 4"""


def energy_power_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered energy with the energy derived from voltage, current and power factor."""
    return power_quality.compute_energy_power_mismatch(
        ParquetCatalog(spark, data_dir).readings
    )


ENERGY_POWER_MISMATCH_SQL = f"""
    WITH apparent AS (
        SELECT meter_id, slot, sum(v.qty::DOUBLE * i.qty::DOUBLE) AS volt_amperes
        FROM {_PHASE_SLOTS} v JOIN {_PHASE_SLOTS} i USING (meter_id, slot, phase)
        WHERE v.channel = 'v' AND i.channel = 'i' GROUP BY ALL HAVING count(*) = 3)
    SELECT meter_id, {sql.SLOT_DAY} AS day, count(*) AS n_slots, sum(kwh)::DOUBLE AS metered_kwh,
           sum(volt_amperes * qty / 4000) AS implied_kwh,
           if(implied_kwh > 0, metered_kwh / implied_kwh, NULL) AS ratio
    FROM apparent JOIN {sql.IMPORT_SERIES} USING (meter_id, slot)
    JOIN {sql.SLOT_VALUES} USING (meter_id, slot)
    WHERE channel = 'pf' AND phase = 3 AND qty > 0 GROUP BY 1, 2"""
