"""Imported energy for billing: validated, gap-filled daily series and their restatements."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.analytics.reading_quality import STUCK_SLOTS, flag_spikes
from meterflow.functions import clock
from meterflow.functions.quantities import narrow
from meterflow.operators.slots import (
    build_import_series_by_meter,
    filter_usable_readings,
    with_run_id,
    with_slot,
)
from meterflow.schedule import INTERVAL_MINUTES, INTERVALS_PER_DAY
from meterflow.sinks.table import Table

BILLING_DAYS = schemas.build_schema(
    meter_id=schemas.LONG,
    day=schemas.DATE,
    slot=schemas.TIMESTAMP_NTZ,
    raw_kwh=schemas.QUANTITY,
    fault=schemas.STRING,
    kwh=schemas.DOUBLE,
    quality=schemas.STRING,
)

# Time between the end of a day and its settlement.
SETTLEMENT_DELAY = timedelta(hours=2)


def get_billing_table(spark: SparkSession, path: str) -> Table:
    """Return the published billing table, partitioned by day."""
    return Table(spark, path, BILLING_DAYS, {"billing_day": F.col("day")})


def billing_days(readings: DataFrame, cutoff_date: date) -> DataFrame:
    """Return all 96 slots, with quality flags, for each meter-day with data before ``cutoff_date``.

    Missing, negative, stuck and spike values are labeled in ``fault``. They are imputed with the
    mean of the meter's valid values at that time of day and marked ``estimated``, or left ``open``
    if there are no such values.
    """
    series = with_run_id(
        flag_spikes(build_import_series_by_meter(readings)), ["meter_id", "kwh"]
    )
    run_length = F.count("*").over(Window.partitionBy("meter_id", "kwh", "run"))
    fault = (
        F.when(F.col("kwh") < 0, "negative")
        .when((F.col("kwh") != 0) & (run_length >= STUCK_SLOTS), "stuck")
        .when(F.col("is_spike"), "spike")
    )
    slot_value = F.struct(F.col("kwh").alias("raw_kwh"), fault.alias("fault"))
    map_entries = series.select(
        "meter_id",
        clock.interval_day("slot").alias("day"),
        F.struct(clock.quarter_of_day("slot"), slot_value).alias("entry"),
    )
    # These steps reuse the first window's partitioning by meter, so they need no further shuffle.
    meter_days = map_entries.groupBy("meter_id", "day").agg(
        F.map_from_entries(F.collect_list("entry")).alias("values")
    )
    quarter_hours = meter_days.selectExpr(
        "*", f"explode(sequence(0, {INTERVALS_PER_DAY - 1})) AS quarter"
    )
    slots = quarter_hours.selectExpr(
        "meter_id",
        "day",
        "quarter",
        f"CAST(day AS TIMESTAMP_NTZ) + (quarter + 1) * INTERVAL {INTERVAL_MINUTES} MINUTES AS slot",
        "values[quarter].raw_kwh AS raw_kwh",
        "if(values[quarter] IS NULL, 'missing', values[quarter].fault) AS fault",
    )
    valid_kwh = F.expr("if(fault IS NULL, double(raw_kwh), NULL)")
    mean_kwh = F.avg(valid_kwh).over(Window.partitionBy("meter_id", "quarter"))
    quality = F.expr(
        "if(fault IS NULL, 'measured', if(kwh IS NULL, 'open', 'estimated'))"
    )
    imputed = slots.withColumn("kwh", F.coalesce(valid_kwh, mean_kwh)).withColumn(
        "quality", quality
    )
    return imputed.filter(F.col("day") < cutoff_date).select(BILLING_DAYS.names)


def publish_billing_days(
    readings: DataFrame, cutoff_date: date, billing_table: Table
) -> None:
    """Write the result of ``billing_days``, overwriting the day partitions it covers."""
    billing_table.replace_touched(billing_days(readings, cutoff_date))


def restate_daily_energy(
    readings: DataFrame, delay: timedelta = SETTLEMENT_DELAY
) -> DataFrame:
    """Return daily totals for meter-days with late-arriving or revised slots after settlement."""
    day = clock.interval_day("slot")
    settlement_ts = day.cast(schemas.TIMESTAMP_NTZ) + (timedelta(days=1) + delay)
    is_on_time = F.col("received_at").isNull() | (F.col("received_at") <= settlement_ts)
    slots = (
        with_slot(filter_usable_readings(readings, ["kwh_imp"]))
        .groupBy("meter_id", "slot")
        .agg(
            narrow(F.max(F.when(is_on_time, F.col("qty")))).alias("settled"),
            narrow(F.max("qty")).alias("final"),
        )
    )
    kwh_exprs = {
        "settled_kwh": "settled",
        "late_kwh": "if(settled IS NULL, final, NULL)",
        "revised_kwh": "final - settled",
        "final_kwh": "final",
    }
    daily_totals = slots.groupBy("meter_id", day.alias("day")).agg(
        F.expr("count_if(settled IS NULL) AS n_late"),
        F.expr("count_if(settled != final) AS n_revised"),
        *(F.expr(f"nvl(sum({expr}), 0) AS {name}") for name, expr in kwh_exprs.items()),
    )
    return daily_totals.filter("n_late + n_revised > 0")
