"""Data quality validation of raw readings before they are loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.functions.quantities import overflows
from meterflow.operators.dimensions import flag_meters
from meterflow.schedule import INTERVAL_MINUTES
from meterflow.sinks.filesystem import publishing
from meterflow.sinks.table import COMPRESSION_CODEC

# Angles and power factors are signed; all other channels must be non-negative.
SIGNED_CHANNELS = ("ang", "pf")


@dataclass(frozen=True)
class ScreeningResult:
    """Clean and quarantined readings. Each input row appears in exactly one of the two."""

    clean: DataFrame
    quarantine: DataFrame


def validate_readings(
    readings: DataFrame, meter_points: DataFrame, clock: datetime
) -> DataFrame:
    """Add ``reason``: the first validation rule each reading fails, or null if it is valid."""
    reason = (
        F.when(F.col("qty").isNull(), "null_qty")
        .when(overflows("qty"), "overflow")
        .when((F.col("qty") < 0) & ~F.col("channel").isin(*SIGNED_CHANNELS), "negative")
        .when(F.col("ts") > timestamp_ntz_literal(clock), "future")
        .when(F.minute("ts") % INTERVAL_MINUTES != 0, "off_grid")
        .when(~F.col("known"), "unknown_meter")
    )
    flagged = flag_meters(
        readings.select(schemas.READINGS.names), meter_points, "known"
    )
    return flagged.select(*schemas.READINGS.names, reason.alias("reason"))


def screen_readings(
    readings: DataFrame, meter_points: DataFrame, clock: datetime, path: str
) -> ScreeningResult:
    """Write ``<path>/outcome=clean`` and ``<path>/outcome=quarantine``, and publish atomically.

    Each partition is written separately, since one partitioned write would sort all the readings.
    """
    spark = readings.sparkSession
    validated = validate_readings(readings, meter_points, clock)
    outcome_filters = {"clean": "reason IS NULL", "quarantine": "reason IS NOT NULL"}
    with publishing(spark, path) as staging_path:
        for outcome, condition in outcome_filters.items():
            validated.filter(condition).write.parquet(
                f"{staging_path}/outcome={outcome}", compression=COMPRESSION_CODEC
            )
    published = spark.read.schema(
        schemas.build_schema(validated.schema, outcome=schemas.STRING)
    ).parquet(path)
    return ScreeningResult(
        clean=published.filter("outcome = 'clean'").drop("outcome", "reason"),
        quarantine=published.filter("outcome = 'quarantine'").drop("outcome"),
    )
