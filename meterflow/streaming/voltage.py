"""Streaming voltage jobs: one-hour sliding windows per supply area, and alarms per meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import bucket_start, minutes
from meterflow.functions.quantities import is_voltage_breach
from meterflow.operators.dimensions import readings_with_area
from meterflow.operators.readings import phase_measures
from meterflow.operators.slots import filter_usable_readings, with_slot
from meterflow.schedule import INTERVAL_MINUTES
from meterflow.streaming.job import StreamJob
from meterflow.streaming.state import (
    DailyTable,
    HourlyTable,
    to_day_partitions,
    shift_day_partitions,
)

VOLTAGES_SCHEMA = schemas.build_schema(schemas.PHASE_CHANNEL, area=schemas.STRING)
QUARTER_HOUR_STATS_SCHEMA = schemas.build_schema(
    area=schemas.STRING,
    slot=schemas.TIMESTAMP_NTZ,
    source=schemas.STRING,
    n=schemas.LONG,
    n_outside=schemas.LONG,
    **dict.fromkeys(("least", "greatest", "total"), schemas.QUANTITY),
)
WINDOW_STATS_SCHEMA = schemas.build_schema(
    area=schemas.STRING,
    window_start=schemas.TIMESTAMP_NTZ,
    n_readings=schemas.LONG,
    n_outside=schemas.LONG,
    min_v=schemas.QUANTITY,
    max_v=schemas.QUANTITY,
    mean_v=schemas.DOUBLE,
)
ALARMS_SCHEMA = schemas.build_schema(
    meter_id=schemas.LONG,
    first_ts=schemas.TIMESTAMP_NTZ,
    last_ts=schemas.TIMESTAMP_NTZ,
    n_phases=schemas.INT,
    min_v=schemas.QUANTITY,
    max_v=schemas.QUANTITY,
    phase_bits=schemas.INT,
)


def _select_voltages(readings: DataFrame) -> DataFrame:
    return filter_usable_readings(readings, phase_measures("v")).select(
        schemas.PHASE_CHANNEL.names
    )


def aggregate_quarter_hours(voltages: DataFrame, *keys: str) -> DataFrame:
    """Compute partial voltage aggregates by area, quarter hour and any additional ``keys``."""
    return (
        with_slot(voltages)
        .groupBy("area", "slot", *keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_voltage_breach("qty")).alias("n_outside"),
            F.min("qty").alias("least"),
            F.max("qty").alias("greatest"),
            F.sum("qty").alias("total"),
        )
    )


def aggregate_sliding_windows(quarter_hour_stats: DataFrame) -> DataFrame:
    """Roll up ``aggregate_quarter_hours`` output into one-hour windows sliding by 15 minutes."""
    window = F.window("slot", "1 hour", f"{INTERVAL_MINUTES} minutes")
    return quarter_hour_stats.groupBy(
        "area", window["start"].alias("window_start")
    ).agg(
        F.sum("n").alias("n_readings"),
        F.sum("n_outside").alias("n_outside"),
        F.min("least").alias("min_v"),
        F.max("greatest").alias("max_v"),
        F.expr("double(sum(total)) / sum(n) AS mean_v"),
    )


class AreaVoltageJob(StreamJob):
    """Incrementally maintain the output of ``aggregate_sliding_windows``.

    Each reading is counted once, under the area its meter had when it was first ingested. Raw
    voltages are re-read only for the partitions a batch affects. Each quarter-hour aggregate
    records its ``source`` partition, and windows are computed from these much smaller aggregates.
    """

    def __init__(
        self, spark: SparkSession, path: str, roster: DataFrame, n_buckets: int = 1
    ) -> None:
        super().__init__(spark, path)
        self.roster = roster
        self.voltages = HourlyTable(
            spark, f"{path}/voltages", VOLTAGES_SCHEMA, n_buckets
        )
        self.quarters = DailyTable(
            spark, f"{path}/quarters", QUARTER_HOUR_STATS_SCHEMA, "slot"
        )
        self.windows = DailyTable(
            spark, f"{path}/windows", WINDOW_STATS_SCHEMA, "window_start"
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return _select_voltages(readings)

    def absorb(self, batch: DataFrame) -> None:
        affected_partitions = self.voltages.partitions_of(batch)
        if not affected_partitions:
            return
        new_readings = readings_with_area(
            self.voltages.unseen(batch, affected_partitions), self.roster
        )
        self.voltages.land(self.voltages.by_hour(new_readings))

        # Recompute aggregates rather than incrementing them, so replaying a batch is idempotent.
        days = to_day_partitions(affected_partitions)
        raw_df = self.voltages.read(affected_partitions).withColumn(
            "source", self.voltages.partition_name()
        )
        unchanged_df = self.quarters.read(days).filter(
            ~F.col("source").isin(affected_partitions)
        )
        self.quarters.replace(
            unchanged_df.unionByName(aggregate_quarter_hours(raw_df, "source")), days
        )

        # The last windows of a day overlap the next day.
        stale_days = days | shift_day_partitions(days, -1)
        windows_df = aggregate_sliding_windows(
            self.quarters.read(stale_days | shift_day_partitions(stale_days, 1))
        )
        self.windows.replace(
            windows_df.filter(self.windows.in_partitions(stale_days)), stale_days
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class VoltageAlarmsJob(StreamJob):
    """Sessionize each meter's voltage breaches into alarms, with gaps of up to ``gap_minutes``.

    A late breach can extend a stored alarm or merge the two alarms on either side of it.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes
        self.alarms = DailyTable(spark, f"{path}/alarms", ALARMS_SCHEMA, "last_ts")

    def prepare(self, readings: DataFrame) -> DataFrame:
        return (
            _select_voltages(readings)
            .filter(is_voltage_breach("qty"))
            .selectExpr(
                "meter_id",
                "ts AS first_ts",
                "ts AS last_ts",
                "qty AS min_v",
                "qty AS max_v",
                "shiftleft(1, phase) AS phase_bits",
            )
        )

    def absorb(self, batch: DataFrame) -> None:
        batch_days = self.alarms.partitions_of(batch)
        if not batch_days:
            return
        affected_days = batch_days | self._days_within_reach(batch, batch_days)
        # Breaches in one gap-sized bucket share an alarm, so pre-aggregate bursts into a few spans.
        spans = self._unite(
            batch.withColumn("alarm", bucket_start("first_ts", self.gap_minutes))
        )
        spans = spans.unionByName(self.alarms.read(affected_days))
        self.alarms.replace(self._unite(self._number_alarms(spans)), affected_days)

    def result(self) -> DataFrame:
        return self.alarms.read().drop("phase_bits")

    def _days_within_reach(self, batch: DataFrame, batch_days: set[str]) -> set[str]:
        """Return the day partitions (by end time) of stored alarms that the batch could change."""
        earliest_day = min(
            shift_day_partitions(batch_days, -1 - self.gap_minutes // (24 * 60))
        )
        candidate_days = {
            day for day in self.alarms.partitions() if day >= earliest_day
        }
        # Use per-meter bounds so one meter with a lagging clock doesn't rewrite every later day.
        gap = minutes(self.gap_minutes)
        meter_bounds = batch.groupBy("meter_id").agg(
            (F.min("first_ts") - gap).alias("lo"), (F.max("last_ts") + gap).alias("hi")
        )
        stored_alarms = self.alarms.read(candidate_days).join(meter_bounds, "meter_id")
        return self.alarms.partitions_of(
            stored_alarms.filter("last_ts >= lo AND first_ts <= hi")
        )

    def _number_alarms(self, spans: DataFrame) -> DataFrame:
        meter_window = Window.partitionBy("meter_id").orderBy("first_ts")
        prev_max_ts = F.max("last_ts").over(
            meter_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans.withColumn(
            "is_new", F.col("first_ts") > prev_max_ts + minutes(self.gap_minutes)
        )
        return flagged_df.withColumn("alarm", F.count_if("is_new").over(meter_window))

    @staticmethod
    def _unite(spans: DataFrame) -> DataFrame:
        merged_df = spans.groupBy("meter_id", "alarm").agg(
            *(F.min(name).alias(name) for name in ("first_ts", "min_v")),
            *(F.max(name).alias(name) for name in ("last_ts", "max_v")),
            F.bit_or("phase_bits").alias("phase_bits"),
        )
        return merged_df.withColumn("n_phases", F.bit_count("phase_bits")).drop("alarm")
