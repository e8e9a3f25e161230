"""A day-ahead forecast of each meter's imported energy."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import clock
from meterflow.operators.slots import build_import_series
from meterflow.schedule import INTERVAL_MINUTES, INTERVALS_PER_DAY

MIN_HISTORY_SLOTS = 7 * INTERVALS_PER_DAY


def forecast_day(
    readings: DataFrame, day: date, min_history: int = MIN_HISTORY_SLOTS
) -> DataFrame:
    """Return forecast and actual energy for the 96 slots of ``day`` per meter with enough history.

    The model is the meter's daily load profile: the median per quarter hour over earlier days of
    the same type (weekday or weekend). Medians are robust to spikes and minimise absolute error. A
    quarter hour with no history for that day type falls back to all days, then to the meter's
    median level. No data after the start of ``day`` leaks into the forecast.
    """
    midnight = datetime.combine(day, time())
    start = clock.timestamp_ntz_literal(midnight)
    end = clock.timestamp_ntz_literal(
        midnight + timedelta(days=1, minutes=INTERVAL_MINUTES)
    )
    history_kwh = F.when(F.col("slot") <= start, F.col("kwh"))
    same_day_type_kwh = F.when(
        clock.is_weekend("slot") == (day.weekday() >= 5), history_kwh
    )

    quarter_stats = (
        build_import_series(readings.filter(F.col("ts") < end), exact=False)
        .repartition("meter_id")
        .groupBy("meter_id", clock.quarter_of_day("slot").alias("quarter"))
        .agg(
            F.count(history_kwh).alias("n_past"),
            F.coalesce(F.median(same_day_type_kwh), F.median(history_kwh)).alias(
                "typical"
            ),
            F.max(F.when(F.col("slot") > start, F.col("kwh"))).alias("actual"),
        )
    )
    profiles = quarter_stats.groupBy("meter_id").agg(
        F.sum("n_past").alias("n_past"),
        F.median("typical").alias("level"),
        F.expr(
            "map_from_entries(collect_list((quarter, (typical, actual)))) AS profile"
        ),
    )
    return (
        profiles.filter(F.col("n_past") >= min_history)
        .withColumn("quarter", F.expr(f"explode(sequence(0, {INTERVALS_PER_DAY - 1}))"))
        .select(
            "meter_id",
            (start + clock.minutes((F.col("quarter") + 1) * INTERVAL_MINUTES)).alias(
                "slot"
            ),
            F.expr("greatest(nvl(profile[quarter].typical, level), 0) AS forecast_kwh"),
            F.expr("profile[quarter].actual AS actual_kwh"),
        )
    )
