"""Normalize source tables into a single long-format readings table and per-meter codes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import schemas
from meterflow.operators.incremental import due_intervals
from meterflow.operators.readings import nan_to_null


@dataclass(frozen=True)
class SourceData:
    """Source readings and the per-meter codes from ``resolve_meter_codes``."""

    readings: DataFrame
    codes: DataFrame

    def due_intervals(self, windows: DataFrame) -> DataFrame:
        return due_intervals(self.readings, windows)


def get_channel_schema(channel: str) -> StructType:
    """Return the schema of a channel's source table."""
    if channel not in schemas.CHANNELS:
        raise ValueError(f"unknown channel {channel!r}")
    return (
        schemas.ENERGY_CHANNEL
        if channel in schemas.ENERGY_CHANNELS
        else schemas.PHASE_CHANNEL
    )


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``. A missing column is an error.

    Numbers may arrive as floats or strings; NaN and empty strings are then converted to null.
    """
    schemas.require_columns(source, df.columns, schema.names)
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}

    def build_cast_expr(name: str, dtype: str) -> str:
        value = (
            f"nullif({name}, '')"
            if name in string_columns and dtype != "string"
            else name
        )
        return f"CAST({value} AS {dtype}) AS {name}"

    cast_exprs = [
        build_cast_expr(field.name, field.dataType.simpleString()) for field in schema
    ]
    return nan_to_null(df).selectExpr(*cast_exprs)


def load_readings(tables: Mapping[str | tuple[str, ...], DataFrame]) -> DataFrame:
    """Union source tables into the long-format readings table. Energy rows have a null phase.

    Each table is keyed by its channel. A table with a ``channel`` column and several channels that
    share a schema is keyed by a tuple of them; its rows for any other channel are filtered out.
    """

    def to_readings(channels: str | tuple[str, ...], df: DataFrame) -> DataFrame:
        if isinstance(channels, str):
            channels, df = (channels,), df.withColumn("channel", F.lit(channels))
        (channel_schema,) = {get_channel_schema(channel) for channel in channels}
        expected_schema = schemas.build_schema(channel_schema, channel=schemas.STRING)
        typed_df = conform_to_schema(
            df, expected_schema, f"channel {', '.join(channels)}"
        )
        if "phase" not in channel_schema.names:
            typed_df = typed_df.withColumn("phase", F.lit(None).cast("int"))
        return typed_df.filter(F.col("channel").isin(*channels)).selectExpr(
            *schemas.READINGS.names
        )

    return reduce(DataFrame.union, (to_readings(*entry) for entry in tables.items()))
