"""Streaming jobs for imported energy: hourly totals and each meter's latest reading."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import interval_hour, timestamp_ntz_literal
from meterflow.functions.quantities import narrow
from meterflow.operators.dimensions import select_distinct_meters
from meterflow.operators.slots import filter_usable_readings, with_slot
from meterflow.sinks.table import Table
from meterflow.streaming.job import StreamJob
from meterflow.streaming.state import HourlyTable

# Maps each of an hour's four slot columns to the minute at which the slot ends.
KWH_COLUMN_MINUTES = {"kwh_15": 15, "kwh_30": 30, "kwh_45": 45, "kwh_60": 0}

HOURLY_ENERGY_SCHEMA = schemas.build_schema(
    meter_id=schemas.LONG,
    hour_start=schemas.TIMESTAMP_NTZ,
    n_slots=schemas.LONG,
    kwh=schemas.QUANTITY,
    **dict.fromkeys(KWH_COLUMN_MINUTES, schemas.QUANTITY),
)
LATEST_ENERGY_SCHEMA = schemas.build_schema(
    meter_id=schemas.LONG, last_ts=schemas.TIMESTAMP_NTZ, last_kwh=schemas.QUANTITY
)

SILENCE_THRESHOLD = timedelta(hours=1)


class HourlyEnergyJob(StreamJob):
    """Aggregates imported energy per meter and hour.

    Each hourly row stores its four slot values, so a revised reading is not double-counted.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 1) -> None:
        super().__init__(spark, path)
        self.hours = HourlyTable(
            spark, f"{path}/hours", HOURLY_ENERGY_SCHEMA, n_buckets, "hour_start"
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return with_slot(filter_usable_readings(readings, ["kwh_imp"])).select(
            "meter_id",
            interval_hour("slot").alias("hour_start"),
            *(
                F.expr(f"if(minute(slot) = {end_minute}, qty, NULL) AS {name}")
                for name, end_minute in KWH_COLUMN_MINUTES.items()
            ),
        )

    def absorb(self, batch: DataFrame) -> None:
        self.hours.merge(batch, self._total)

    def result(self) -> DataFrame:
        return self.hours.read().drop(*KWH_COLUMN_MINUTES)

    @staticmethod
    def _total(slots_df: DataFrame) -> DataFrame:
        totals = {
            "n_slots": sum(
                F.col(name).isNotNull().cast("bigint") for name in KWH_COLUMN_MINUTES
            ),
            "kwh": sum(
                F.coalesce(narrow(name), F.lit(0)) for name in KWH_COLUMN_MINUTES
            ),
        }
        max_exprs = [F.max(name).alias(name) for name in KWH_COLUMN_MINUTES]
        return (
            slots_df.groupBy("meter_id", "hour_start")
            .agg(*max_exprs)
            .withColumns(totals)
        )


class MeterStatusJob(StreamJob):
    """Tracks each roster meter's latest imported energy and status (live, silent or never).

    Readings timestamped after ``clock`` are ignored; it defaults to the current time in the session
    time zone. State is bounded to one entry per meter, so it fits in Spark's state store.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        clock: datetime | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.roster = roster
        self.clock = timestamp_ntz_literal(clock) if clock else F.localtimestamp()
        self.latest = Table(spark, f"{self.path}/latest", LATEST_ENERGY_SCHEMA)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return (
            filter_usable_readings(readings, ["kwh_imp"])
            .filter(F.col("ts") <= self.clock)
            .groupBy("meter_id")
            .agg(F.expr("max(struct(ts AS last_ts, qty AS last_kwh)) AS latest"))
            .select("meter_id", "latest.*")
        )

    def absorb(self, batch: DataFrame) -> None:
        self.latest.replace(batch)

    def result(self) -> DataFrame:
        status = (
            F.when(F.col("last_ts").isNull(), "never")
            .when(F.col("last_ts") < self.clock - SILENCE_THRESHOLD, "silent")
            .otherwise("live")
        )
        meters = select_distinct_meters(self.roster).join(
            self.latest.read(), "meter_id", "left"
        )
        return meters.withColumn("status", status)
