"""Data quality checks on raw readings: conflicts, gaps, clock offsets, stuck values and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    bucket_start,
    interval_day,
    seconds_off_grid,
    slot_number,
    slot_start_time,
)
from meterflow.functions.quantities import narrow
from meterflow.operators import reshape
from meterflow.operators.dimensions import select_distinct_meters
from meterflow.operators.quantiles import percentile_rank_sql
from meterflow.operators.readings import (
    MEASURE_SOURCES,
    filter_measures,
    measure_predicate_sql,
)
from meterflow.operators.slots import (
    group_consecutive_runs,
    build_import_series_by_meter,
    with_slot,
)
from meterflow.operators.volume import repartition_by_size, apply_bloom_filter
from meterflow.schedule import INTERVALS_PER_DAY, INTERVALS_PER_HOUR
from meterflow.sinks.scratch import materialize

STUCK_SLOTS = 2 * INTERVALS_PER_HOUR

# Reason a reading is dropped from the wide row, keyed by the required measure that is missing.
_MISSING_CHANNEL_REASONS = {
    "i_a": "no_current",
    "v_a": "no_voltage",
    "ang_a": "no_angle",
    "kwh_imp": "no_import",
    "kvarh_imp": "no_import",
}


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find cells (meter, minute, channel, phase) with more than one distinct value.

    The result includes the maximum value, which the sync uses, and the most recently received one.
    """
    cell_key = ["meter_id", "ts", "channel", "phase"]
    candidates = materialize(
        _filter_duplicate_candidates(readings.filter("qty IS NOT NULL"))
    )
    value_counts = (
        repartition_by_size(
            candidates.withColumn("ts", bucket_start("ts", 1)), *cell_key
        )
        .groupBy(*cell_key, "qty")
        .agg(F.count("*").alias("n_rows"), F.max("received_at").alias("received_at"))
    )
    return (
        value_counts.groupBy(cell_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
            F.expr("max(struct(received_at, qty)).qty AS latest_qty"),
        )
        .filter("n_values > 1")
    )


def _filter_duplicate_candidates(readings: DataFrame) -> DataFrame:
    """Prefilter to readings that may have a duplicate cell key; nearly all readings are unique.

    Each series is split into 64-minute blocks, with a bitmap of the minutes that have a reading. A
    block contains duplicates only if it has more readings than set bits. Hash collisions between
    blocks can produce false positives.
    """
    indexed = readings.withColumn("minute", slot_number("ts", 1))
    block_hash = F.xxhash64("meter_id", "channel", "phase", F.shiftright("minute", 6))
    duplicate_count = F.expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, int(minute & 63)))) AS surplus"
    )
    duplicate_blocks = (
        indexed.groupBy(block_hash.alias("digest"))
        .agg(duplicate_count)
        .filter("surplus > 0")
    )
    return apply_bloom_filter(indexed, block_hash, duplicate_blocks).drop("minute")


def audit_dropped_readings(readings: DataFrame) -> DataFrame:
    """Count cells included in or dropped from the wide rows, per meter, channel and cause."""
    layout = reshape.INTERVAL

    def build_stack_row_sql(measure: str) -> str:
        when_clauses = "".join(
            f"WHEN NOT {reshape.all_present_sql([required])} THEN '{_MISSING_CHANNEL_REASONS[required]}' "
            for required in reshape.get_ancestors(layout, measure)
        )
        cause_sql = f"CASE WHEN NOT {reshape.all_present_sql([measure])} THEN NULL {when_clauses}ELSE 'shown' END"
        return f"'{MEASURE_SOURCES[measure][0]}', {cause_sql}"

    # A meter has few distinct presence patterns, so aggregate first and unpivot each only once.
    patterns = (
        reshape.aggregate_cells(readings, layout)
        .groupBy("meter_id", "present")
        .agg(
            F.count("*").alias("n"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    unpivot_sql = f"stack({len(layout)}, {', '.join(map(build_stack_row_sql, layout))}) AS (channel, cause)"
    return (
        patterns.selectExpr("*", unpivot_sql)
        .filter("cause IS NOT NULL")
        .groupBy("meter_id", "channel", "cause")
        .agg(
            F.sum("n").alias("n_cells"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )


def compute_daily_completeness(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the slots each enrolled meter reported, for every day on which any meter reported."""
    non_null_readings = filter_measures(readings, ["kwh_imp", "i_a"]).filter(
        "qty IS NOT NULL"
    )
    daily_counts = materialize(
        with_slot(non_null_readings)
        .groupBy("meter_id", "slot")
        .agg(
            F.expr(f"any({measure_predicate_sql('kwh_imp')}) AS has_energy"),
            F.expr(f"any({measure_predicate_sql('i_a')}) AS has_current"),
        )
        .groupBy("meter_id", interval_day("slot").alias("day"))
        .agg(
            F.expr("count_if(has_energy) AS n_energy"),
            F.expr("count_if(has_current) AS n_current"),
            F.expr("count_if(has_energy AND has_current) AS n_both"),
        )
    )
    reporting_days = daily_counts.select(F.collect_set("day")).scalar()
    return (
        select_distinct_meters(roster)
        .withColumn("days", reporting_days)
        .selectExpr("meter_id", "explode(days) AS day")
        .join(daily_counts, ["meter_id", "day"], "left")
        .fillna(0, ["n_energy", "n_current", "n_both"])
        .withColumn("completeness", F.col("n_energy") / INTERVALS_PER_DAY)
    )


def find_interval_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps in each meter's imported energy between its first and last reported slots."""
    non_null_readings = filter_measures(readings, ["kwh_imp"]).filter("qty IS NOT NULL")
    slots = with_slot(non_null_readings).select("meter_id", "slot").distinct()
    return (
        slots.select("meter_id", slot_number("slot").alias("this"))
        .withColumn(
            "next", F.lead("this").over(Window.partitionBy("meter_id").orderBy("this"))
        )
        .filter("next > this + 1")
        .select(
            "meter_id",
            slot_start_time(F.col("this") + 1).alias("gap_start"),
            slot_start_time(F.col("next") - 1).alias("gap_end"),
            F.expr("next - this - 1 AS n_missing"),
        )
    )


def compute_clock_offsets(readings: DataFrame) -> DataFrame:
    """Summarize each meter's offsets from the slot grid and count timestamps later than arrival."""
    timestamps = readings.groupBy("meter_id", "ts").agg(
        F.expr("any(ts > received_at) AS ahead")
    )
    # Only 900 offsets are possible, so a meter's histogram stays small regardless of row count.
    histogram = timestamps.groupBy(
        "meter_id", seconds_off_grid("ts").alias("off_by")
    ).agg(F.count("*").alias("n"), F.count_if("ahead").alias("n_ahead"))
    meter_window = Window.partitionBy("meter_id")
    totals = {
        "total": F.sum("n").over(meter_window),
        "reached": F.sum("n").over(meter_window.orderBy("off_by")),
    }
    return (
        histogram.withColumns(totals)
        .groupBy("meter_id")
        .agg(
            F.sum("n").alias("n_times"),
            F.expr("sum(if(off_by > 0, n, 0)) AS n_off_grid"),
            F.expr(
                f"min(if(reached >= {percentile_rank_sql(50, 'total')}, off_by, NULL)) AS median_offset"
            ),
            F.max("off_by").alias("max_offset"),
            F.sum("n_ahead").alias("n_ahead"),
        )
    )


def find_stuck_meters(readings: DataFrame, min_slots: int = STUCK_SLOTS) -> DataFrame:
    """Find runs of at least ``min_slots`` slots where a meter repeats one non-zero energy value."""
    series = build_import_series_by_meter(readings).filter("kwh != 0")
    runs = group_consecutive_runs(series, ["meter_id", "kwh"]).agg(
        F.min("slot").alias("start_slot"),
        F.max("slot").alias("end_slot"),
        F.count("*").alias("n_slots"),
    )
    long_runs = runs.filter(F.col("n_slots") >= min_slots)
    return long_runs.select("meter_id", "start_slot", "end_slot", "n_slots", "kwh")


def find_consumption_spikes(readings: DataFrame) -> DataFrame:
    """Return the slots flagged by ``flag_spikes``, with the median energy of their neighbours."""
    return (
        flag_spikes(build_import_series_by_meter(readings))
        .filter("is_spike")
        .drop("is_spike")
    )


def flag_spikes(
    series: DataFrame, factor: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Flag slots whose energy exceeds ``factor`` times the median of the surrounding two hours."""
    series = series.withColumn("number", slot_number("slot"))
    window_sql = "OVER (PARTITION BY meter_id ORDER BY number)"
    neighbours = [
        f"if(abs({window_fn}(number, {offset}) {window_sql} - number) <= {INTERVALS_PER_HOUR},"
        f" {window_fn}(kwh, {offset}) {window_sql}, NULL)"
        for window_fn in ("lag", "lead")
        for offset in range(1, INTERVALS_PER_HOUR + 1)
    ]
    median_sql = (
        f"get(sort_array(around), int({percentile_rank_sql(50, 'size(around)')}) - 1)"
    )
    has_baseline = F.expr(f"n_neighbours >= {min_neighbours} AND typical_kwh > 0")
    return (
        series.withColumn(
            "around", F.expr(f"array_compact(array({', '.join(neighbours)}))")
        )
        .selectExpr(
            "meter_id",
            "slot",
            "kwh",
            f"{median_sql} AS typical_kwh",
            "bigint(size(around)) AS n_neighbours",
        )
        .withColumn(
            "is_spike", has_baseline & (F.col("kwh") > narrow("typical_kwh") * factor)
        )
    )
