"""Approximate fleet-wide metrics using bounded-size sketches, so only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from meterflow.functions.clock import interval_day, seconds_between
from meterflow.operators.dimensions import readings_with_area
from meterflow.operators.readings import phase_measures
from meterflow.operators.slots import filter_usable_readings
from meterflow.schedule import INTERVAL_MINUTES

# 2^14 HyperLogLog registers take 8 KiB and give a standard error below 1%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch of this size keeps each meter's count error below 0.1% of all rows.
TRACKED_METERS = 4000


def reporting_summaries(readings: DataFrame) -> DataFrame:
    """Count non-null readings and build an HLL sketch of their meter ids, per channel and day."""
    return (
        readings.filter("qty IS NOT NULL")
        .groupBy("channel", interval_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("meter_id", REGISTER_BITS).alias("meters"),
        )
    )


def estimate_reporting_meters(summaries: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct meters per channel from ``reporting_summaries``."""
    periods_sql = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)"
    )
    return (
        summaries.selectExpr("*", periods_sql)
        .groupBy("channel", "grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("n_meters"),
        )
    )


def _with_quantiles(
    grouped: GroupedData,
    value_col: Column | str,
    percentiles: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    summary = grouped.agg(
        F.count("*").alias("n_values"), *extra_aggs, estimates.alias("estimates")
    )
    percentile_cols = {
        f"p{p:02d}": F.col("estimates")[i] for i, p in enumerate(percentiles)
    }
    return summary.withColumns(percentile_cols).drop("estimates")


def estimate_voltage_percentiles(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th voltage percentiles per supply area and day."""
    voltages = filter_usable_readings(readings, phase_measures("v")).select(
        "meter_id", "ts", "qty"
    )
    grouped = readings_with_area(voltages, roster).groupBy(
        "area", interval_day("ts").alias("day")
    )
    return _with_quantiles(grouped, F.col("qty").cast("double"), (1, 50, 99))


def estimate_arrival_delay(
    readings: DataFrame, slow_seconds: int = 60 * INTERVAL_MINUTES
) -> DataFrame:
    """Estimate percentiles of arrival delay in seconds, per channel and arrival day."""
    delays = readings.filter("received_at IS NOT NULL").select(
        "channel",
        F.col("received_at").cast("date").alias("day"),
        seconds_between("ts", "received_at").alias("delay"),
    )
    n_slow = F.count_if(F.col("delay") > slow_seconds).alias("n_slow")
    return _with_quantiles(
        delays.groupBy("channel", "day"), "delay", (50, 95, 99), n_slow
    )


def find_heavy_hitter_meters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find meters with at least ``min_share`` of a channel's rows, with estimated counts.

    The threshold is set 25% below ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    max_heavy_hitters = int(1 / threshold) + 1
    max_items_tracked = max(TRACKED_METERS, 30 * max_heavy_hitters)
    top_k = F.expr(
        f"approx_top_k(meter_id, {2 * max_heavy_hitters}, {max_items_tracked}) AS busiest"
    )
    return (
        readings.groupBy("channel")
        .agg(F.count("*").alias("channel_rows"), top_k)
        .selectExpr("channel", "channel_rows", "inline(busiest) AS (meter_id, n_rows)")
        .filter(F.col("n_rows") >= threshold * F.col("channel_rows"))
        .select("channel", "meter_id", "channel_rows", "n_rows")
    )
