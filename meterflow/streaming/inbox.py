"""Parquet file streaming source for readings, and replay of historical readings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.session import run_concurrently
from meterflow.sinks.filesystem import HadoopDirectory, ManagedDirectory
from meterflow.sinks.table import COMPRESSION_CODEC
from meterflow.sources.files import FEED_SCHEMAS, ParquetCatalog, with_null_phase
from meterflow.streaming.job import StreamJob

MAX_BATCH_BYTES = 2**34


class LandingZone:
    """A directory with one ``<feed>.parquet`` subdirectory per feed, where new files land.

    A micro-batch reads at most ``batch_bytes`` per feed, or a single file if that is larger.
    """

    def __init__(
        self, spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.batch_bytes = batch_bytes

    def stream(self, *feeds: str) -> DataFrame:
        """Union the given feeds (all by default) into a single stream of readings."""
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": self.batch_bytes}

        def read_feed(feed: str) -> DataFrame:
            reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).options(**options)
            df = reader.parquet(f"{self.path}/{feed}.parquet")
            return df if "phase" in df.columns else with_null_phase(df)

        return reduce(DataFrame.union, map(read_feed, feeds or FEED_SCHEMAS))

    def deliver(self, feed: str, readings: DataFrame) -> None:
        """Append readings to a feed."""
        self.release(self.hold(feed, readings))

    def hold(self, feed: str, readings: DataFrame) -> ManagedDirectory:
        """Stage readings in a hidden directory that streams ignore until ``release`` is called."""
        staging_dir = HadoopDirectory(
            self.spark, f"{self.path}/{feed}.parquet"
        ).new_subfolder("_")
        readings.select(FEED_SCHEMAS[feed].names).write.parquet(
            staging_dir.path, compression=COMPRESSION_CODEC
        )
        return staging_dir

    @staticmethod
    def release(staging_dir: ManagedDirectory) -> None:
        staging_dir.rename(staging_dir.name.removeprefix("_"))


def replay(
    job: StreamJob,
    catalog: ParquetCatalog,
    *feeds: str,
    n_deliveries: int = 3,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Backfill a job by streaming historical readings to it in arrival order.

    Readings are copied to the job's own landing zone in several deliveries. For each, the job
    resumes from its checkpoint, processes the new files in size-limited micro-batches, and stops.
    """
    readings_by_feed = {feed: catalog.read(feed, FEED_SCHEMAS[feed]) for feed in feeds}
    landing_zone = LandingZone(job.spark, f"{job.path}/inbox", batch_bytes)
    arrival_times = reduce(
        DataFrame.union, (df.select("received_at") for df in readings_by_feed.values())
    )
    quantiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
    upper_bounds = (
        arrival_times.select(
            F.percentile_approx("received_at", quantiles, 100)
        ).first()[0]
        or []
    )
    write_actions = [
        partial(landing_zone.hold, feed, df.filter(arrival_filter))
        for arrival_filter in iter_arrival_filters(upper_bounds[:-1])
        for feed, df in readings_by_feed.items()
    ]
    staging_dirs = run_concurrently(job.spark, write_actions)
    for start in range(0, len(staging_dirs), len(feeds)):
        for staging_dir in staging_dirs[start : start + len(feeds)]:
            landing_zone.release(staging_dir)
        job.catch_up(landing_zone.stream(*feeds))


def iter_arrival_filters(boundaries: Sequence[datetime]) -> Iterator[Column]:
    """Yield predicates that split readings into ``received_at`` ranges at the given boundaries.

    Upper bounds are inclusive and the last range is open-ended. Nulls fall in the first range.
    """
    received_at = F.col("received_at")
    bounds = [timestamp_ntz_literal(boundary) for boundary in boundaries]
    if not bounds:
        yield F.lit(True)
        return
    yield received_at.isNull() | (received_at <= bounds[0])
    for lower, upper in zip(bounds, bounds[1:]):
        yield (received_at > lower) & (received_at <= upper)
    yield received_at > bounds[-1]
