"""Helpers for building small test tables from literal rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow import schemas
from meterflow.operators.readings import MEASURE_SOURCES
from meterflow.sources.channels import SourceData

QUARTER_HOUR = timedelta(minutes=15)

TABLE_SCHEMAS = {
    "energy_readings": schemas.ENERGY_READINGS,
    "phase_readings": schemas.PHASE_READINGS,
    "meter_points": schemas.METER_POINTS,
    "accounts": schemas.ACCOUNTS,
    "devices": schemas.DEVICES,
    "roster": schemas.ROSTER,
    "account_roster": schemas.ROSTER,
    "checkpoints": schemas.CHECKPOINTS,
    "stored_intervals": schemas.INTERVALS,
    "meter_list": schemas.METER_LIST,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "reading_corrections": schemas.READING_CORRECTIONS,
}
METER_CODES_SCHEMA = schemas.build_schema(
    schemas.METERS, plant_number=schemas.STRING, contract_account=schemas.STRING
)


def at(moment: str | datetime) -> datetime:
    """Parse an ISO timestamp. The date defaults to 2023-06-01 if only a time is given."""
    if isinstance(moment, datetime):
        return moment
    return datetime.fromisoformat(moment if "-" in moment else f"2023-06-01 {moment}")


def reading(meter: int, ts, measure: str, qty=1, received_at=None) -> dict:
    channel, phase = MEASURE_SOURCES[measure]
    values = (meter, ts, channel, phase, qty, received_at)
    return dict(zip(schemas.PHASE_READINGS.names, values))


def make_reading_series(
    meter: int, start, measure: str, quantities: Iterable
) -> list[dict]:
    """Build one reading per quarter hour from ``start``. A quantity of ``...`` skips that slot."""
    slots = enumerate(quantities)
    return [
        reading(meter, at(start) + n * QUARTER_HOUR, measure, q)
        for n, q in slots
        if q is not ...
    ]


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns.

    Timestamps may be strings, and quantities may be any numeric type or a string.
    """
    converters = {
        schemas.TIMESTAMP_NTZ: at,
        schemas.QUANTITY: lambda value: Decimal(str(value)),
    }

    def convert_row(row: dict | tuple) -> dict:
        values = row if isinstance(row, dict) else dict(zip(schema.names, row))
        non_null_fields = [
            field for field in schema if values.get(field.name) is not None
        ]
        return {
            f.name: converters.get(f.dataType, lambda v: v)(values[f.name])
            for f in non_null_fields
        }

    return pa.Table.from_pylist(
        [convert_row(row) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.PHASE_READINGS, rows)


def make_meters_df(spark: SparkSession, *meters: int | None) -> DataFrame:
    return make_df(spark, schemas.METERS, [(meter,) for meter in meters])


def make_source(
    spark: SparkSession, readings: Iterable[dict], codes: Iterable[tuple] = ()
) -> SourceData:
    return SourceData(
        make_readings_df(spark, readings), make_df(spark, METER_CODES_SCHEMA, codes)
    )


def write_tables(data_dir: Path, readings: Iterable[dict] = (), **tables: list) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    readings = list(readings)
    tables.setdefault(
        "energy_readings", [row for row in readings if row["phase"] is None]
    )
    tables.setdefault(
        "phase_readings", [row for row in readings if row["phase"] is not None]
    )
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
