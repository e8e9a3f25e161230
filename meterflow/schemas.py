"""Schemas for every table that the library reads or writes.

Timestamps are timezone-naive wall-clock times and mark the end of their interval. Codes are strings
to preserve leading zeros and spaces.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
BOOLEAN = BooleanType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = DecimalType(38, 18)

ENERGY_CHANNELS = ("kwh_imp", "kwh_exp", "kvarh_imp", "kvarh_exp")
PHASE_CHANNELS = ("i", "v", "ang", "pf", "thdi", "thdv")
CHANNELS = ENERGY_CHANNELS + PHASE_CHANNELS

# Measure columns of a wide interval row, in the target's column order.
MEASURES = (
    "i_a",
    "i_b",
    "i_c",
    "v_a",
    "v_b",
    "v_c",
    "pf",
    "ang_a",
    "ang_b",
    "ang_c",
    "kvarh_imp",
    "kvarh_exp",
    "kwh_imp",
    "kwh_exp",
)
# Measures written to a reporting database as decimal strings.
TEXT_MEASURES = ("pf", *ENERGY_CHANNELS)
CODE_COLUMNS = ("plant_number", "contract_account")
INTERVAL_KEY = ["meter_id", "ts"]


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([field for base in bases for field in base] + extra_fields)


ENERGY_CHANNEL = build_schema(meter_id=LONG, ts=TIMESTAMP_NTZ, qty=QUANTITY)
PHASE_CHANNEL = build_schema(meter_id=LONG, ts=TIMESTAMP_NTZ, phase=INT, qty=QUANTITY)
READINGS = build_schema(
    meter_id=LONG, ts=TIMESTAMP_NTZ, channel=STRING, phase=INT, qty=QUANTITY
)
ENERGY_READINGS = build_schema(
    meter_id=LONG,
    ts=TIMESTAMP_NTZ,
    channel=STRING,
    qty=QUANTITY,
    received_at=TIMESTAMP_NTZ,
)
PHASE_READINGS = build_schema(READINGS, received_at=TIMESTAMP_NTZ)

METERS = build_schema(meter_id=LONG)
METER_POINTS = build_schema(meter_id=LONG, customer_id=LONG, device_id=LONG)
ACCOUNTS = build_schema(customer_id=LONG, customer_code=STRING)
DEVICES = build_schema(device_id=LONG, plant_number=STRING)

ROSTER = build_schema(
    row_id=LONG,
    meter_id=LONG,
    contract_account=STRING,
    area=STRING,
    tariff=STRING,
    site_note=STRING,
)
CHECKPOINTS = build_schema(meter_id=LONG, last_ts=TIMESTAMP_NTZ)
INTERVALS = build_schema(
    meter_id=LONG,
    plant_number=STRING,
    **dict.fromkeys(MEASURES, QUANTITY),
    ts=TIMESTAMP_NTZ,
    contract_account=STRING,
)

METER_LIST = build_schema(line=STRING)
LOOKUP_REQUESTS = build_schema(request_id=LONG, meter_id=LONG, start_date=STRING)
READING_CORRECTIONS = build_schema(build_schema(correction_id=LONG), READINGS)

# No job that loads the target depends on these columns, so a source may omit them.
OPTIONAL_COLUMNS = {"received_at", "area", "tariff", "site_note"}


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its schema."""


def require_columns(
    source: str, actual_columns: list[str], required_columns: list[str]
) -> None:
    """Raise MissingColumnsError if any non-optional column is missing (case-insensitive)."""
    present = {name.lower() for name in actual_columns} | OPTIONAL_COLUMNS
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
