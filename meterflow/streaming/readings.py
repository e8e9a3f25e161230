"""Streaming jobs that ingest readings and match their current and energy channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import bucket_start, minutes
from meterflow.operators.readings import filter_measures, measure_predicate_sql
from meterflow.schedule import INTERVAL_MINUTES
from meterflow.streaming.job import StreamJob
from meterflow.streaming.state import HourlyTable

MATCHES_SCHEMA = schemas.build_schema(
    meter_id=schemas.LONG,
    ts=schemas.TIMESTAMP_NTZ,
    current_at=schemas.TIMESTAMP_NTZ,
    energy_at=schemas.TIMESTAMP_NTZ,
    status=schemas.STRING,
)


class IngestReadingsJob(StreamJob):
    """Ingest readings, dropping duplicates however late they arrive and keeping revisions."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = 1) -> None:
        super().__init__(spark, path)
        self.landed = HourlyTable(spark, f"{path}/landed", schemas.READINGS, n_buckets)

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(schemas.READINGS.names)

    def absorb(self, batch: DataFrame) -> None:
        self.landed.land(self.landed.unseen(batch, self.landed.partitions_of(batch)))

    def result(self) -> DataFrame:
        return self.landed.read()


class MatchChannelsJob(StreamJob):
    """Classify each interval's energy as ``in_time`` for its wide row, ``late`` or ``missing``.

    An energy reading that arrives before the matching current reading is stored, but is excluded
    from the result until the current reading arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_minutes: int = INTERVAL_MINUTES,
        n_buckets: int = 1,
    ) -> None:
        super().__init__(spark, path)
        self.grace_minutes = grace_minutes
        self.matches = HourlyTable(spark, f"{path}/matches", MATCHES_SCHEMA, n_buckets)

    def prepare(self, readings: DataFrame) -> DataFrame:
        received_df = filter_measures(readings, ["i_a", "kwh_imp"]).filter(
            "received_at IS NOT NULL"
        )
        return received_df.select(
            "meter_id",
            bucket_start("ts", 1).alias("ts"),
            F.expr(
                f"if({measure_predicate_sql('i_a')}, received_at, NULL) AS current_at"
            ),
            F.expr(
                f"if({measure_predicate_sql('kwh_imp')}, received_at, NULL) AS energy_at"
            ),
        )

    def absorb(self, batch: DataFrame) -> None:
        self.matches.merge(batch, self._match)

    def result(self) -> DataFrame:
        return self.matches.read().filter("current_at IS NOT NULL")

    def _match(self, arrivals: DataFrame) -> DataFrame:
        deadline = F.col("current_at") + minutes(self.grace_minutes)
        status = (
            F.when(F.col("energy_at").isNull(), "missing")
            .when(F.col("energy_at") > deadline, "late")
            .when(F.col("energy_at") <= deadline, "in_time")
        )
        earliest_arrivals = [
            F.min(name).alias(name) for name in ("current_at", "energy_at")
        ]
        return (
            arrivals.groupBy(schemas.INTERVAL_KEY)
            .agg(*earliest_arrivals)
            .withColumn("status", status)
        )
