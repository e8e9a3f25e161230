"""Energy and demand per meter, account, area and tariff.

All reports are built on per-slot values, so resent and revised readings are deduplicated. Energy
is summed as exact decimals and cast to double only when converted to power.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions import clock
from meterflow.functions.quantities import demand_kw
from meterflow.operators.dimensions import resolve_meter_account, with_roster_attribute
from meterflow.operators.quantiles import exact_percentiles
from meterflow.operators.slots import build_import_series, aggregate_slot_values
from meterflow.schedule import INTERVALS_PER_HOUR
from meterflow.sinks.scratch import materialize

# First and last hour (inclusive) of the peak band, Monday to Friday.
PEAK_HOURS = (9, 21)


def _month_column() -> Column:
    return clock.interval_month("slot").alias("month")


def _peak_slot_agg(kwh_col: str) -> Column:
    """Build an aggregate for the earliest slot with the maximum ``kwh_col``; null if all null."""
    return F.expr(
        f"min(if({kwh_col} IS NULL, NULL, struct(-{kwh_col}, slot))).slot AS peak_slot"
    )


def compute_energy_rollups(readings: DataFrame) -> DataFrame:
    """Sum each meter's four energy channels by hour, day and month."""
    energy_sums = [F.sum(channel).alias(channel) for channel in schemas.ENERGY_CHANNELS]
    hourly = (
        aggregate_slot_values(readings, schemas.ENERGY_CHANNELS)
        .repartition("meter_id")
        .groupBy("meter_id", clock.interval_hour("slot").alias("hour"))
        .agg(F.count("*").alias("n_slots"), *energy_sums)
    )
    periods_sql = """
        stack(3, 'hour', hour,
                 'day', CAST(date(hour) AS TIMESTAMP_NTZ),
                 'month', CAST(trunc(date(hour), 'month') AS TIMESTAMP_NTZ))
        AS (grain, period_start)"""
    return (
        hourly.selectExpr("*", periods_sql)
        .groupBy("meter_id", "grain", "period_start")
        .agg(F.sum("n_slots").alias("n_slots"), *energy_sums)
    )


def compute_monthly_account_energy(
    readings: DataFrame, meter_points: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute monthly import, export and combined peak demand across each account's meters."""
    energy_sums = [F.sum("kwh_imp").alias("kwh_imp"), F.sum("kwh_exp").alias("kwh_exp")]
    # Count each meter at its first slot of the month to avoid a distinct count on huge accounts.
    prev_month = F.lag("month").over(Window.partitionBy("meter_id").orderBy("slot"))
    account_slots = (
        aggregate_slot_values(readings, ["kwh_imp", "kwh_exp"])
        .select("*", _month_column())
        .withColumn("opens_month", ~prev_month.eqNullSafe(F.col("month")))
        .join(resolve_meter_account(meter_points, accounts), "meter_id", "left")
        .groupBy("contract_account", "month", "slot")
        .agg(F.count_if("opens_month").alias("n_meters"), *energy_sums)
    )
    return account_slots.groupBy("contract_account", "month").agg(
        F.sum("n_meters").alias("n_meters"),
        *energy_sums,
        demand_kw(F.max("kwh_imp")).alias("peak_kw"),
        _peak_slot_agg("kwh_imp"),
    )


def compute_peak_demand(readings: DataFrame) -> DataFrame:
    """Compute each meter's monthly single-slot peak, rolling-hour peak and load factor."""
    month_window = Window.partitionBy("meter_id", "month").orderBy("number")
    hour_window = month_window.rangeBetween(1 - INTERVALS_PER_HOUR, 0)
    is_full_hour = F.count("*").over(hour_window) == INTERVALS_PER_HOUR
    return (
        build_import_series(readings)
        .select("*", _month_column(), clock.slot_number("slot").alias("number"))
        .withColumn("hour_kwh", F.when(is_full_hour, F.sum("kwh").over(hour_window)))
        .groupBy("meter_id", "month")
        .agg(
            demand_kw(F.max("kwh")).alias("peak_kw"),
            _peak_slot_agg("kwh"),
            F.max("hour_kwh").cast("double").alias("hour_peak_kw"),
            (demand_kw(F.sum("kwh")) / F.count("*")).alias("mean_kw"),
        )
        .withColumn("load_factor", F.expr("if(peak_kw > 0, mean_kw / peak_kw, NULL)"))
    )


def compute_time_of_use_energy(readings: DataFrame) -> DataFrame:
    """Compute each meter's monthly imported energy and maximum demand by peak/off-peak band."""
    in_peak_hours = F.hour(clock.inside_interval("slot")).between(*PEAK_HOURS)
    band = F.when(in_peak_hours & ~clock.is_weekend("slot"), "peak").otherwise(
        "off_peak"
    )
    return (
        build_import_series(readings)
        .groupBy("meter_id", _month_column(), band.alias("band"))
        .agg(
            F.count("*").alias("n_slots"),
            F.sum("kwh").alias("kwh"),
            demand_kw(F.max("kwh")).alias("max_kw"),
        )
    )


def compute_area_load_curve(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute imported and exported power per supply area and slot."""
    return (
        with_roster_attribute(
            aggregate_slot_values(readings, ["kwh_imp", "kwh_exp"]), roster, "area"
        )
        .groupBy("area", "slot")
        .agg(
            F.count("*").alias("n_meters"),
            F.expr("count_if(kwh_exp > 0) AS n_exporting"),
            demand_kw(F.sum("kwh_imp")).alias("import_kw"),
            demand_kw(F.sum("kwh_exp")).alias("export_kw"),
        )
        .fillna(0.0, ["import_kw", "export_kw"])
    )


def compute_coincident_peak(readings: DataFrame) -> DataFrame:
    """Find the fleet's monthly peak slot and each meter's demand and share in that slot."""
    series = build_import_series(readings)
    # Safe to broadcast: there is only one row per month.
    fleet_peaks = F.broadcast(
        series.groupBy("slot")
        .agg(F.sum("kwh").alias("kwh"))
        .groupBy(_month_column().alias("peak_month"))
        .agg(_peak_slot_agg("kwh"), demand_kw(F.max("kwh")).alias("fleet_kw"))
    )
    # A null-safe join adds no filter to either side, so both can share one scan and shuffle.
    return (
        series.select("*", _month_column())
        .join(fleet_peaks, F.expr("month <=> peak_month"), "left")
        .groupBy("meter_id", "month", "peak_slot", "fleet_kw")
        .agg(
            demand_kw(F.expr("max(if(slot = peak_slot, kwh, NULL))")).alias(
                "coincident_kw"
            ),
            demand_kw(F.max("kwh")).alias("own_peak_kw"),
        )
        .withColumn("share", F.try_divide("coincident_kw", "fleet_kw"))
    )


def rank_top_consumers(
    readings: DataFrame, roster: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` meters by imported energy for each area and month.

    Spark also applies the rank limit before the shuffle, so no task processes an entire area.
    """
    totals = (
        build_import_series(readings)
        .groupBy("meter_id", _month_column())
        .agg(F.sum("kwh").alias("kwh"))
    )
    rank_window = Window.partitionBy("area", "month").orderBy(F.desc("kwh"), "meter_id")
    return (
        with_roster_attribute(totals, roster, "area")
        .select(
            "area",
            "month",
            F.row_number().over(rank_window).alias("place"),
            "meter_id",
            "kwh",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_load_profiles(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of demand per tariff, day type and quarter hour."""
    keys = ["tariff", "day_type", "quarter_of_day"]
    percentiles = (10, 50, 90)
    values = materialize(
        with_roster_attribute(build_import_series(readings), roster, "tariff").select(
            "tariff",
            F.when(clock.is_weekend("slot"), "weekend")
            .otherwise("weekday")
            .alias("day_type"),
            clock.quarter_of_day("slot").alias("quarter_of_day"),
            "kwh",
        )
    )
    means = values.groupBy(keys).agg(
        F.count("*").alias("n_values"),
        (demand_kw(F.sum("kwh")) / F.count("*")).alias("mean_kw"),
    )
    return means.join(exact_percentiles(values, keys, "kwh", percentiles), keys).select(
        *means.columns, *(demand_kw(f"p{p}").alias(f"p{p}_kw") for p in percentiles)
    )
