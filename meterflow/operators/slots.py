"""Resample raw readings into 15-minute time series.

A *slot* is a timestamp floored to 15 minutes, and a *slot value* is a meter's maximum valid
quantity for a measure in a slot. Slot values are partially aggregated before the shuffle, so even a
high-volume meter produces at most 96 rows per day from each input task. Downstream per-meter work
is therefore bounded by the time range, not by the input size. The same holds when readings are
first repartitioned by meter and slot, which distributes a high-volume meter across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import bucket_start, slot_number
from meterflow.functions.quantities import is_valid_quantity
from meterflow.operators.readings import (
    filter_measures,
    measure_predicate_sql,
    phase_measures,
)
from meterflow.operators.volume import estimate_partition_count
from meterflow.schedule import INTERVAL_MINUTES

# Estimated memory per slot in a task that sorts for several consecutive window functions.
_WINDOWED_SLOT_BYTES = 512


def with_slot(readings: DataFrame) -> DataFrame:
    """Add each reading's ``slot``."""
    return readings.withColumn("slot", bucket_start("ts", INTERVAL_MINUTES))


def filter_usable_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the readings of ``measures`` whose quantity is not null and does not overflow."""
    return filter_measures(readings, measures).filter(is_valid_quantity("qty"))


def aggregate_slot_values(
    readings: DataFrame,
    measures: Sequence[str],
    exact: bool = True,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return ``meter_id``, ``slot`` and each measure's maximum, for slots with a valid reading.

    If ``exact`` is false, values are cast to doubles, which are cheaper to shuffle. If ``n_tasks``
    is set, readings are first shuffled into that many partitions, so input tasks do not aggregate.
    """
    valid_df = with_slot(filter_usable_readings(readings, measures))
    if not exact:
        valid_df = valid_df.withColumn("qty", F.col("qty").cast("double"))
    if n_tasks:
        valid_df = valid_df.repartition(n_tasks, "meter_id", "slot")
    agg_exprs = [
        F.expr(f"max(qty) FILTER (WHERE {measure_predicate_sql(m)}) AS {m}")
        for m in measures
    ]
    return valid_df.groupBy("meter_id", "slot").agg(*agg_exprs)


def build_import_series(
    readings: DataFrame, exact: bool = True, n_tasks: int | None = None
) -> DataFrame:
    """Return the slot values of imported energy as ``meter_id``, ``slot`` and ``kwh``."""
    return aggregate_slot_values(
        readings, ["kwh_imp"], exact, n_tasks
    ).withColumnRenamed("kwh_imp", "kwh")


def build_import_series_by_meter(readings: DataFrame) -> DataFrame:
    """Return ``build_import_series`` partitioned by meter, for per-meter window functions.

    The partition count scales with the number of readings.
    """
    n_tasks = estimate_partition_count(
        filter_measures(readings, ["kwh_imp"]), _WINDOWED_SLOT_BYTES
    )
    return build_import_series(readings, n_tasks=n_tasks).repartition(
        n_tasks, "meter_id"
    )


def build_phase_series(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return the maximum valid ``qty`` per meter, channel, phase (A, B or C) and slot."""
    valid_df = filter_usable_readings(
        readings, [m for channel in channels for m in phase_measures(channel)]
    )
    keys = ["meter_id", "channel", "phase", "slot"]
    return with_slot(valid_df).groupBy(keys).agg(F.max("qty").alias("qty"))


def with_run_id(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run``, an ID shared by consecutive slots with the same ``keys`` (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("slot"))
    return series.withColumn("run", slot_number("slot") - row_number)


def group_consecutive_runs(series: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group slots into the maximal consecutive runs identified by ``with_run_id``."""
    return with_run_id(series, keys).groupBy(*keys, "run")
