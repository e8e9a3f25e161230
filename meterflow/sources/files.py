"""Readers for tables stored as Parquet files."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow import schemas
from meterflow.operators.dimensions import resolve_meter_codes
from meterflow.operators.incremental import build_extraction_windows
from meterflow.schedule import Schedule
from meterflow.session import run_concurrently
from meterflow.sources.channels import SourceData, get_channel_schema

FEED_SCHEMAS = {
    "energy_readings": schemas.ENERGY_READINGS,
    "phase_readings": schemas.PHASE_READINGS,
}
SOURCE_TABLES = (*FEED_SCHEMAS, "meter_points", "accounts", "devices")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, verify: bool
) -> DataFrame:
    """Read Parquet with an explicit schema, keeping its column order even for partition columns.

    Spark fills columns missing from the files with nulls. With ``verify``, one file footer is read
    first and a missing required column raises an error instead.
    """
    if verify:
        schemas.require_columns(path, spark.read.parquet(path).columns, schema.names)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def with_null_phase(energy_df: DataFrame) -> DataFrame:
    """Add a null ``phase`` to batch or streaming energy readings to match the phase schema."""
    return energy_df.selectExpr(
        "meter_id", "ts", "channel", "CAST(NULL AS INT) AS phase", "qty", "received_at"
    )


class ParquetCatalog:
    """A directory of tables, each stored as a file or subdirectory named ``<name>.parquet``.

    Jobs that load the target should set ``verify``, so that they fail on a renamed source column
    rather than loading nulls.
    """

    def __init__(self, spark: SparkSession, path: str, verify: bool = False) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.verify = verify

    def read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.path}/{name}.parquet", schema, self.verify
        )

    @cached_property
    def energy_readings(self) -> DataFrame:
        return with_null_phase(self.read("energy_readings", schemas.ENERGY_READINGS))

    @cached_property
    def phase_readings(self) -> DataFrame:
        return self.read("phase_readings", schemas.PHASE_READINGS)

    @cached_property
    def readings(self) -> DataFrame:
        return self.energy_readings.union(self.phase_readings)

    @cached_property
    def meter_points(self) -> DataFrame:
        return self.read("meter_points", schemas.METER_POINTS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts", schemas.ACCOUNTS)

    @cached_property
    def devices(self) -> DataFrame:
        return self.read("devices", schemas.DEVICES)

    @cached_property
    def roster(self) -> DataFrame:
        return self.read("roster", schemas.ROSTER)

    @cached_property
    def account_roster(self) -> DataFrame:
        return self.read("account_roster", schemas.ROSTER)

    @cached_property
    def checkpoints(self) -> DataFrame:
        return self.read("checkpoints", schemas.CHECKPOINTS)

    @cached_property
    def stored_intervals(self) -> DataFrame:
        return self.read("stored_intervals", schemas.INTERVALS)

    @cached_property
    def meter_list(self) -> DataFrame:
        return self.read("meter_list", schemas.METER_LIST)

    @cached_property
    def lookup_requests(self) -> DataFrame:
        return self.read("lookup_requests", schemas.LOOKUP_REQUESTS)

    @cached_property
    def reading_corrections(self) -> DataFrame:
        return self.read("reading_corrections", schemas.READING_CORRECTIONS)

    @cached_property
    def codes(self) -> DataFrame:
        return resolve_meter_codes(self.meter_points, self.accounts, self.devices)

    @cached_property
    def source(self) -> SourceData:
        if self.verify:
            # Each footer read is an independent Spark job, so run them concurrently.
            run_concurrently(
                self.spark, (partial(getattr, self, name) for name in SOURCE_TABLES)
            )
        return SourceData(self.readings, self.codes)

    def windows(self, schedule: Schedule) -> DataFrame:
        """Build a run's extraction windows from this catalog's roster and checkpoints."""
        return build_extraction_windows(self.roster, self.checkpoints, schedule)

    def channel(self, name: str) -> DataFrame:
        """Return one channel's readings with the schema of its source table."""
        readings = (
            self.energy_readings
            if name in schemas.ENERGY_CHANNELS
            else self.phase_readings
        )
        return readings.filter(F.col("channel") == name).select(
            get_channel_schema(name).names
        )
