"""Filters and projections on the long-format readings table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.functions.text import decimal_text, format_timestamp
from meterflow.operators.skew import lookup_join


def phase_measures(channel: str) -> list[str]:
    """Return the measure names for a channel's phases A, B and C."""
    return [f"{channel}_{letter}" for letter in "abc"]


# Maps each measure name to its source channel and phase. Phase 3 of pf is the total of all phases.
MEASURE_SOURCES: dict[str, tuple[str, int | None]] = {
    **{channel: (channel, None) for channel in schemas.ENERGY_CHANNELS},
    **{
        measure: (channel, phase)
        for channel in schemas.PHASE_CHANNELS
        for phase, measure in enumerate(phase_measures(channel))
    },
    "pf": ("pf", 3),
}


def measure_predicate_sql(*measures: str) -> str:
    """Return a SQL predicate that matches readings of any of ``measures``."""
    channels_by_phase = defaultdict(list)
    for channel, phase in map(MEASURE_SOURCES.__getitem__, measures):
        channels_by_phase["IS NULL" if phase is None else f"= {phase}"].append(
            f"'{channel}'"
        )
    predicates = (
        f"phase {p} AND channel IN ({', '.join(c)})"
        for p, c in channels_by_phase.items()
    )
    return f"({' OR '.join(predicates)})"


def filter_measures(readings: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Return the readings of the given measures. The predicate is pushed down to the scan."""
    return readings.filter(measure_predicate_sql(*measures))


def filter_phase(readings: DataFrame, channel: str, phase: int) -> DataFrame:
    """Return the time series for one phase of one channel."""
    filtered_df = readings.filter(
        (F.col("channel") == channel) & (F.col("phase") == phase)
    )
    return filtered_df.select("meter_id", "ts", "qty")


def filter_time_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows whose untruncated timestamp is between ``start`` and ``end``, inclusive."""
    return df.filter(
        F.col("ts").between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def filter_received_by(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings received by ``as_of``, including those with a null ``received_at``."""
    received_at = F.col("received_at")
    return readings.filter(
        received_at.isNull() | (received_at <= timestamp_ntz_literal(as_of))
    )


def filter_meters(df: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the rows of the given meters. Duplicates in ``meters`` do not duplicate rows."""
    return lookup_join(df, meters.select("meter_id").distinct(), "left_semi")


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite ``qty`` with the reading's latest manual correction, even if that value is null."""
    join_keys = ["meter_id", "ts", "channel", "phase_name"]
    phase_name = F.expr("nvl(string(phase), '')")
    latest_df = (
        corrections.withColumn("phase_name", phase_name)
        .groupBy(join_keys)
        .agg(
            F.max_by("qty", "correction_id").alias("new_qty"),
            F.lit(True).alias("corrected"),
        )
    )
    joined_df = lookup_join(
        readings.withColumn("phase_name", phase_name), latest_df, "left", join_keys
    )
    return joined_df.withColumn("qty", F.expr("if(corrected, new_qty, qty)")).select(
        readings.columns
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. Other columns keep their type."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def scan_channel(readings: DataFrame, measure: str) -> DataFrame:
    """Return one measure's readings, with ``qty`` as a decimal string named after the measure."""
    filtered_df = filter_measures(readings, [measure])
    return filtered_df.select("meter_id", "ts", decimal_text("qty").alias(measure))


def scan_channels_as_text(readings: DataFrame) -> DataFrame:
    """Return energy and total power factor readings, with timestamp and quantity as strings."""
    return filter_measures(readings, schemas.TEXT_MEASURES).select(
        "meter_id",
        "channel",
        format_timestamp("ts").alias("datetime_meter"),
        decimal_text("qty").alias("qty_text"),
    )
