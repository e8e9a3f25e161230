"""Audits of the target table and reconciliation against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import bucket_start, interval_day, is_month_end
from meterflow.functions.quantities import is_valid_quantity
from meterflow.operators.readings import filter_measures
from meterflow.operators.volume import estimate_partition_count

_PERIOD_KEY = ["meter_id", "period_year", "period_month"]


def summarize_append(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count total and newly appended rows per meter and period after an append.

    Both arguments are snapshots of the wide table, including its partition columns.
    """
    signed_rows = after.selectExpr(*_PERIOD_KEY, "ts", "1 AS sign").union(
        before.selectExpr(*_PERIOD_KEY, "NULL AS ts", "-1 AS sign")
    )
    return signed_rows.groupBy(_PERIOD_KEY).agg(
        F.count("ts").alias("n_rows"),
        F.sum("sign").alias("n_appended"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def reconcile_target(readings: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile source and target intervals per meter and day, comparing phase A current.

    Counts source-only, target-only, matching and mismatched intervals, and duplicate target rows.
    """
    source_rows = filter_measures(readings, ["i_a"]).selectExpr(
        "meter_id", "ts", "qty", "true AS read"
    )
    target_rows = target.selectExpr("meter_id", "ts", "i_a", "false")
    intervals = (
        source_rows.union(target_rows)
        .withColumn("ts", bucket_start("ts", 1))
        .groupBy(schemas.INTERVAL_KEY)
        .agg(
            F.expr("any(read) AS in_source"),
            F.expr("count_if(NOT read) AS n_stored"),
            F.expr("max(if(read, qty, NULL)) <=> max(if(read, NULL, qty)) AS same"),
        )
    )
    return intervals.groupBy("meter_id", interval_day("ts").alias("day")).agg(
        F.expr("count_if(n_stored = 0) AS n_source_only"),
        F.expr("count_if(NOT in_source) AS n_target_only"),
        F.expr("count_if(in_source AND n_stored > 0 AND same) AS n_equal"),
        F.expr("count_if(in_source AND n_stored > 0 AND NOT same) AS n_different"),
        F.expr("sum(greatest(n_stored - 1, 0)) AS n_surplus_rows"),
    )


def merge_energy_history(readings: DataFrame, target: DataFrame) -> DataFrame:
    """Return one value per meter, minute and energy channel, preferring source over target."""
    channels = list(schemas.ENERGY_CHANNELS)
    columns = ["meter_id", "ts", "channel", "qty"]
    source_rows = filter_measures(readings, channels).selectExpr(
        *columns, "true AS read"
    )
    target_rows = target.unpivot(schemas.INTERVAL_KEY, channels, "channel", "qty")
    combined = source_rows.union(target_rows.selectExpr(*columns, "false"))
    # Repartition first: keys are nearly unique, so map-side aggregation would only waste memory.
    return (
        combined.filter(is_valid_quantity("qty"))
        .withColumn("ts", bucket_start("ts", 1))
        .repartition(estimate_partition_count(combined), *schemas.INTERVAL_KEY)
        .groupBy("meter_id", "ts", "channel")
        .agg(
            F.expr("nvl(max(if(read, qty, NULL)), max(if(read, NULL, qty))) AS qty"),
            F.expr("if(any(read), 'source', 'target') AS origin"),
        )
    )


def check_month_end_close(target: DataFrame) -> DataFrame:
    """Count each meter's intervals on a month's last day and check for the closing midnight row."""
    meter_minutes = target.select("meter_id", bucket_start("ts", 1).alias("ts"))
    on_last_day = is_month_end("ts")
    # Among rows dated on the 1st, only the 00:00 row belongs to the previous day.
    month_end = F.when(on_last_day, F.col("ts").cast("date")).otherwise(
        interval_day("ts")
    )
    return (
        meter_minutes.withColumns({"month_end": month_end, "on_last_day": on_last_day})
        .filter(is_month_end("month_end"))
        .distinct()
        .groupBy("meter_id", "month_end")
        .agg(
            F.expr("count_if(on_last_day) AS n_intervals"),
            F.expr("max(if(on_last_day, ts, NULL)) AS last_ts"),
            F.expr("any(NOT on_last_day) AS closed"),
        )
        .filter("n_intervals > 0")
    )
