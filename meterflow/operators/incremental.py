"""Per-meter checkpoints and the extraction windows derived from them for incremental loads."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import (
    floor_minute,
    minutes,
    slot_number,
    timestamp_ntz_literal,
)
from meterflow.functions.quantities import overflows
from meterflow.operators import reshape
from meterflow.operators.dimensions import filter_active_roster
from meterflow.operators.readings import filter_time_range
from meterflow.operators.skew import (
    get_broadcast_limit,
    lookup_join,
    estimate_row_bytes,
    salted_join,
)
from meterflow.schedule import Schedule

ACCEPTED, BAD, HELD = "accepted", "bad", "held"

LANES = LEVEL, BEHIND = "level", "behind"
LANE_LAG_THRESHOLD = timedelta(hours=12)

# The anchor alone determines which wide rows exist, so no quantities need to be read.
_ANCHOR_LAYOUT = reshape.family("i_a")


def get_latest_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return one row per meter with its latest ``last_ts``."""
    return checkpoints.groupBy("meter_id").agg(F.max("last_ts").alias("last_ts"))


def join_roster_checkpoints(roster: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Left join the roster rows that have a meter ID to each meter's latest checkpoint."""
    joined_df = lookup_join(
        filter_active_roster(roster), get_latest_checkpoints(checkpoints), "left"
    )
    return joined_df.select(*roster.columns, "last_ts")


def resolve_checkpoints(
    roster: DataFrame, checkpoints: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each enrolled meter's checkpoint, truncated to the minute.

    Meters without a checkpoint are flagged ``is_new`` and get the default start.
    """
    enrolled_df = filter_active_roster(roster).selectExpr(
        "meter_id", "true AS enrolled"
    )
    checkpoint_ts = F.coalesce(
        F.max("last_ts"), timestamp_ntz_literal(schedule.default_start)
    )
    return (
        enrolled_df.unionByName(checkpoints, allowMissingColumns=True)
        .groupBy("meter_id")
        .agg(
            F.expr("any(enrolled) AS enrolled"),
            F.expr("max(last_ts) IS NULL AS is_new"),
            floor_minute(checkpoint_ts).alias("last_ts"),
        )
        .filter("enrolled")
        .drop("enrolled")
    )


def build_extraction_windows(
    roster: DataFrame, checkpoints: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each enrolled meter's extraction window.

    It runs from one step after the checkpoint (``lo``) through the cutoff (``hi``).
    """
    return resolve_checkpoints(roster, checkpoints, schedule).select(
        "meter_id",
        "is_new",
        (F.col("last_ts") + minutes(schedule.step_minutes)).alias("lo"),
        timestamp_ntz_literal(schedule.cutoff).alias("hi"),
    )


def with_lane(
    windows: DataFrame, lag_threshold: timedelta = LANE_LAG_THRESHOLD
) -> DataFrame:
    """Add ``lane``: ``behind`` if the window is longer than ``lag_threshold``, else ``level``."""
    is_behind = F.col("lo") < F.col("hi") - lag_threshold
    return windows.withColumn("lane", F.when(is_behind, BEHIND).otherwise(LEVEL))


def prefilter_by_windows(df: DataFrame, windows: DataFrame) -> tuple[DataFrame, bool]:
    """Drop rows after the maximum ``hi`` or before their meter's ``lo``, without a shuffle.

    The overall time range is pushed down to the scan, but a single new meter widens it for all
    meters, so the windows are also broadcast if they fit. Otherwise, only windows that start before
    a threshold are broadcast, and the threshold is the lower bound for all other meters. Some early
    rows then remain, and the returned flag is false to indicate that the filter is not exact.
    """
    open_windows_df = windows.filter("lo <= hi")
    n_open, min_lo, max_hi = open_windows_df.selectExpr(
        "count(*)", "min(lo)", "max(hi)"
    ).first()
    if not n_open:
        return df.limit(0), True

    starts_df = open_windows_df.select("meter_id", "lo")
    max_broadcast_rows = max(
        1, get_broadcast_limit(starts_df) // estimate_row_bytes(starts_df)
    )
    in_range_df = filter_time_range(df, min_lo, max_hi)
    if n_open <= max_broadcast_rows:
        return (
            in_range_df.join(F.broadcast(starts_df), "meter_id")
            .filter("ts >= lo")
            .drop("lo"),
            True,
        )

    # Target half the broadcast limit, leaving the other half for the quantile's rank error.
    fraction = max_broadcast_rows / (2 * n_open)
    quantile = F.percentile_approx("lo", fraction, max(10_000, int(1 / fraction) + 1))
    threshold_ts = timestamp_ntz_literal(starts_df.select(quantile).first()[0])
    lagging_df = F.broadcast(starts_df.filter(F.col("lo") < threshold_ts))
    joined_df = in_range_df.join(lagging_df, "meter_id", "left")
    return (
        joined_df.filter(F.col("ts") >= F.coalesce("lo", threshold_ts)).drop("lo"),
        False,
    )


def get_batch_windows(df: DataFrame) -> DataFrame:
    """Return each meter's window from its earliest through its latest timestamp in ``df``."""
    return df.groupBy("meter_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))


def filter_readings_in_window(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the readings whose untruncated timestamp is in their meter's extraction window."""
    candidates_df, is_exact = prefilter_by_windows(readings, windows)
    if is_exact:
        return candidates_df
    joined_df = salted_join(
        candidates_df, windows.select("meter_id", "lo"), "inner", ["meter_id"]
    )
    return joined_df.filter("ts >= lo").drop("lo")


def due_intervals(
    readings: DataFrame, windows: DataFrame, layout: reshape.Layout = reshape.INTERVAL
) -> DataFrame:
    """Pivot the readings that ``filter_readings_in_window`` would select into wide rows.

    Windows start on whole minutes, so filtering wide rows is equivalent to filtering readings. With
    many meters, the exact filter thus runs after aggregation, and raw readings are never shuffled.
    """
    candidates_df, is_exact = prefilter_by_windows(readings, windows)
    wide_df = reshape.pivot_readings(candidates_df, layout)
    if is_exact:
        return wide_df
    return (
        wide_df.join(windows.select("meter_id", "lo"), "meter_id")
        .filter("ts >= lo")
        .drop("lo")
    )


def get_due_keys(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return only the key columns (meter and timestamp) of ``due_intervals``."""
    return due_intervals(readings, windows, _ANCHOR_LAYOUT).select(schemas.INTERVAL_KEY)


def compute_backlog(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each window's length in slots and the number of wide rows ready to load."""
    ready_counts_df = get_due_keys(readings, windows).groupBy("meter_id").count()
    n_slots = slot_number("hi") - slot_number(F.col("lo") - minutes(1))
    return windows.join(ready_counts_df, "meter_id", "left").select(
        *windows.columns,
        F.greatest(n_slots, F.lit(0)).alias("n_slots"),
        F.coalesce("count", F.lit(0)).alias("n_ready"),
    )


def classify_readings(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Label each reading ``not_enrolled``, ``late`` (never loaded), ``pending`` or ``due``."""
    status_sql = """
        CASE WHEN lo IS NULL THEN 'not_enrolled'
             WHEN ts < lo THEN 'late'
             WHEN ts > hi THEN 'pending'
             ELSE 'due' END AS status"""
    columns = schemas.READINGS.names
    joined_df = lookup_join(
        readings.select(columns), windows.select("meter_id", "lo", "hi"), "left"
    )
    return joined_df.selectExpr(*columns, status_sql)


def has_measure_overflow() -> Column:
    """Return a condition that is true if any text measure overflows its number format."""
    return reduce(or_, map(overflows, schemas.TEXT_MEASURES))


def isolate_failures(intervals: DataFrame, is_bad: Column | None = None) -> DataFrame:
    """Add ``status``: a meter's valid rows are accepted before its first bad row and held after it.

    Holding later rows keeps the checkpoint before the bad row, so it is reprocessed once fixed.
    ``intervals`` is scanned several times, and only the few bad rows are shuffled.
    """
    is_bad = has_measure_overflow() if is_bad is None else is_bad
    first_failures_df = (
        intervals.filter(is_bad)
        .groupBy("meter_id")
        .agg(F.min("ts").alias("stopped_at"))
    )
    status = (
        F.when(is_bad, BAD).when(F.expr("ts > stopped_at"), HELD).otherwise(ACCEPTED)
    )
    return lookup_join(intervals, first_failures_df, "left").select(
        *intervals.columns, status.alias("status")
    )


def build_run_report(windows: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Report each meter's window, row counts and status from the output of ``isolate_failures``."""
    counts_df = classified_df.groupBy("meter_id").agg(
        F.count_if(F.col("status") == ACCEPTED).alias("n_rows"),
        F.count_if(F.col("status") != ACCEPTED).alias("n_rejected"),
    )
    status_sql = "CASE WHEN n_rejected > 0 THEN 'failed' WHEN n_rows > 0 THEN 'loaded' ELSE 'empty' END"
    return (
        windows.select("meter_id", "lo", "hi")
        .join(counts_df, "meter_id", "left")
        .fillna(0, ["n_rows", "n_rejected"])
        .withColumn("status", F.expr(status_sql))
    )


def compute_high_water_marks(intervals: DataFrame) -> DataFrame:
    """Return the latest timestamp of each meter in ``intervals``."""
    return intervals.groupBy("meter_id").agg(F.max("ts").alias("last_ts"))


def upsert_checkpoints(
    checkpoints: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Upsert high-water marks into checkpoints, never moving a checkpoint backwards.

    The result has one row per meter, with the ``action`` taken.
    """
    existing_df = checkpoints.selectExpr(
        "meter_id", "last_ts", "last_ts AS old_ts", "true AS known"
    )
    action_sql = """
        CASE WHEN count(known) = 0 THEN 'inserted'
             WHEN max(last_ts) <=> max(old_ts) THEN 'kept'
             ELSE 'updated' END AS action"""
    return (
        existing_df.unionByName(high_water_marks, allowMissingColumns=True)
        .groupBy("meter_id")
        .agg(
            F.max("old_ts").alias("old_ts"),
            F.max("last_ts").alias("last_ts"),
            F.expr(action_sql),
        )
    )
