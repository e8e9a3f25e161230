"""Maintenance jobs for the wide table: corrections that the append-only sync never makes.

Each job commits its change atomically and rewrites only the affected month partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import floor_minute, timestamp_ntz_literal
from meterflow.operators.dimensions import (
    select_distinct_meters,
    enrich_intervals,
    flag_meters,
)
from meterflow.operators.incremental import get_latest_checkpoints
from meterflow.operators.readings import filter_time_range
from meterflow.operators.reshape import pivot_readings
from meterflow.operators.skew import fits_broadcast, lookup_join
from meterflow.sinks.scratch import materialize
from meterflow.sinks.table import Table
from meterflow.sources.channels import SourceData


def build_wide_rows(source: SourceData) -> DataFrame:
    """Build wide rows from all source readings, ignoring the roster and checkpoints."""
    return enrich_intervals(pivot_readings(source.readings, bulk=True), source.codes)


def rebuild_target(source: SourceData, target: Table) -> DataFrame:
    """Overwrite the entire wide table and return it, for an initial load or recovery."""
    target.replace(build_wide_rows(source))
    return target.read()


def flag_reloaded_rows(
    intervals: DataFrame, roster: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Add ``reloaded``: true for rows of enrolled meters from ``start`` through ``end``."""
    in_range = F.col("ts").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    flagged = flag_meters(intervals, roster, "reloaded")
    return flagged.withColumn("reloaded", F.col("reloaded") & in_range)


def reload_time_range(
    source: SourceData, roster: DataFrame, target: Table, start: datetime, end: datetime
) -> None:
    """Reload the enrolled meters' rows from the source, from ``start`` through ``end``.

    Their existing rows in the range are deleted even if the source has no replacement.
    """
    if start > end:
        raise ValueError("the range ends before it starts")
    # Readings within the same minute as `end` still belong to its wide row.
    readings = filter_time_range(source.readings, start, end + timedelta(minutes=1))
    pivoted = filter_time_range(pivot_readings(readings), start, end)
    replacement_rows = enrich_intervals(
        pivoted.join(select_distinct_meters(roster), "meter_id"), source.codes
    )

    n_days = (end - start).days + 2
    daily_ts = F.least(
        timestamp_ntz_literal(start) + F.col("id").cast("interval day"),
        timestamp_ntz_literal(end),
    )
    partitions = target.partitions_of(
        target.spark.range(n_days).select(daily_ts.alias("ts"))
    )
    existing = flag_reloaded_rows(target.read(partitions), roster, start, end)
    target.replace(
        existing.filter("NOT reloaded").drop("reloaded").unionByName(replacement_rows),
        partitions,
    )


def find_repairs(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``expected`` wide rows that are missing from or differ in ``existing``.

    ``action`` is ``insert`` or ``update``. Only measures are compared, not codes.
    """
    join_keys = schemas.INTERVAL_KEY
    measures = F.struct(*schemas.MEASURES)
    matched = existing.select(*join_keys, measures.alias("held")).join(
        expected, join_keys
    )
    comparison = matched.groupBy(join_keys).agg(
        F.bool_or(F.col("held") != measures).alias("differs")
    )
    action_expr = "if(differs, 'update', 'insert') AS action"
    repairs = expected.join(comparison, join_keys, "left").filter(
        "differs IS NOT FALSE"
    )
    return repairs.selectExpr(*schemas.INTERVALS.names, action_expr)


def repair_intervals(
    source: SourceData,
    checkpoints: DataFrame,
    target: Table,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert and return the rows from ``find_repairs``, up to each meter's checkpoint.

    Updated keys are deduplicated. Target reads are pruned to the months present in the source.
    With ``since``, both sides are read only from that minute onward, which suits a nightly repair.
    """
    is_recent = (
        F.col("ts") >= floor_minute(timestamp_ntz_literal(since))
        if since
        else F.lit(True)
    )
    readings = source.readings.filter(is_recent)
    latest_checkpoints = get_latest_checkpoints(checkpoints)
    if fits_broadcast(latest_checkpoints):
        latest_checkpoints = F.broadcast(latest_checkpoints)
        # Readings within the same minute as a checkpoint still belong to its wide row.
        readings = readings.join(latest_checkpoints, "meter_id").filter(
            "ts < last_ts + INTERVAL 1 MINUTE"
        )
    pivoted = pivot_readings(readings, bulk=True).join(latest_checkpoints, "meter_id")
    expected = materialize(
        enrich_intervals(pivoted.filter("ts <= last_ts"), source.codes)
    )
    existing = target.read(target.partitions_of(expected)).filter(is_recent)
    repairs = materialize(find_repairs(expected, existing))
    target.upsert(repairs)
    return repairs


def archive_expired_months(
    target: Table, archive: Table, clock: datetime, retention_months: int = 12
) -> None:
    """Archive all but the last ``retention_months`` months, counting the month of ``clock``.

    A partition is dropped from the target only after it is archived. Rows already in the archive
    are not appended again, so a run that fails between the two steps is safe to retry.
    """
    if retention_months < 1:
        raise ValueError("at least the current month must be kept")

    def age_in_months(partition: str) -> int:
        year, month = (int(part.partition("=")[2]) for part in partition.split("/"))
        return 12 * (clock.year - year) + clock.month - month

    if expired := {
        month
        for month in target.partitions()
        if age_in_months(month) >= retention_months
    }:
        archive.append(target.read(expired).exceptAll(archive.read(expired)))
        target.drop(expired)


def merge_duplicates(intervals: DataFrame) -> DataFrame:
    """Return one row per meter and timestamp, with max measures, min codes and ``n_copies``."""
    merged = intervals.groupBy(schemas.INTERVAL_KEY).agg(
        *(F.expr(f"max({name}) AS {name}") for name in schemas.MEASURES),
        *(F.expr(f"min({name}) AS {name}") for name in schemas.CODE_COLUMNS),
        F.expr("count(*) AS n_copies"),
    )
    return merged.selectExpr(*schemas.INTERVALS.names, "n_copies")


def deduplicate_intervals(intervals: DataFrame, output_table: Table) -> None:
    """Overwrite ``output_table`` with the result of ``merge_duplicates``; safe to run in place."""
    output_table.replace(merge_duplicates(intervals))


def fill_missing_codes(intervals: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill null codes from ``resolve_meter_codes`` output and flag updated rows as ``changed``."""
    current_codes = codes.withColumnsRenamed(
        {name: f"current_{name}" for name in schemas.CODE_COLUMNS}
    )
    fill_conditions = [
        f"({name} IS NULL AND current_{name} IS NOT NULL)"
        for name in schemas.CODE_COLUMNS
    ]
    filled_columns = {
        name: F.coalesce(name, f"current_{name}") for name in schemas.CODE_COLUMNS
    }
    return (
        lookup_join(intervals, current_codes, "left")
        .withColumns(
            {**filled_columns, "changed": F.expr(" OR ".join(fill_conditions))}
        )
        .selectExpr(*schemas.INTERVALS.names, "changed")
    )


def backfill_interval_codes(target: Table, codes: DataFrame) -> DataFrame:
    """Apply ``fill_missing_codes`` to the target and return all rows with the ``changed`` flag."""
    filled = fill_missing_codes(target.read(), materialize(codes))
    changed_partitions = target.partitions_of(filled.filter("changed"))
    target.replace(
        filled.filter(target.in_partitions(changed_partitions)), changed_partitions
    )
    return filled


def compare_checkpoints(intervals: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compare each meter's checkpoint with its latest stored timestamp.

    A checkpoint that is ``behind`` would reprocess rows; one that is ``ahead`` would skip rows.
    """
    status_expr = """
        CASE WHEN stored_ts IS NULL THEN 'no_rows'
             WHEN old_ts IS NULL THEN 'no_checkpoint'
             WHEN old_ts < stored_ts THEN 'behind'
             WHEN old_ts > stored_ts THEN 'ahead'
             ELSE 'level' END"""
    return (
        intervals.select(schemas.INTERVAL_KEY)
        .unionByName(checkpoints, allowMissingColumns=True)
        .groupBy("meter_id")
        .agg(
            floor_minute(F.max("last_ts")).alias("old_ts"),
            floor_minute(F.max("ts")).alias("stored_ts"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def rebuild_checkpoints(
    intervals: DataFrame, checkpoints: DataFrame, output_table: Table
) -> DataFrame:
    """Rebuild checkpoints from the stored rows and return the ``compare_checkpoints`` result."""
    comparison = materialize(compare_checkpoints(intervals, checkpoints))
    meters_with_rows = comparison.filter("stored_ts IS NOT NULL")
    output_table.replace(
        meters_with_rows.selectExpr("meter_id", "stored_ts AS last_ts")
    )
    return comparison
