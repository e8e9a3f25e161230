"""Plans that compute approximate fleet-wide aggregates using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import sketches
from meterflow.plans.defaults import resolve_output_dir
from meterflow.sinks.scratch import store
from meterflow.sources.files import ParquetCatalog


def approx_reporting_meters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct reporting meters per channel by day and month, from stored sketches."""
    sketches_df = sketches.reporting_summaries(ParquetCatalog(spark, data_dir).readings)
    stored_df = store(
        sketches_df, f"{resolve_output_dir(spark, out_dir)}/reporting_summaries"
    )
    return sketches.estimate_reporting_meters(stored_df)


def approx_voltage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper voltage percentiles per supply area and day."""
    tables = ParquetCatalog(spark, data_dir)
    return sketches.estimate_voltage_percentiles(tables.phase_readings, tables.roster)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of readings at the source, to help tune the sync's cutoff lag."""
    return sketches.estimate_arrival_delay(ParquetCatalog(spark, data_dir).readings)


def approx_flooding_meters(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find each channel's heavy-hitter meters, so that they can be fixed or loaded separately."""
    return sketches.find_heavy_hitter_meters(
        ParquetCatalog(spark, data_dir).readings, share
    )
