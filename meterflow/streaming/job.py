"""Base class for streaming jobs: query startup, backlog processing and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and its stream checkpoint under ``path``.

    A new job with the same path resumes from that checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @abstractmethod
    def prepare(self, readings: DataFrame) -> DataFrame:
        """Transform the stream. Filters and projections here are pushed down to the file scan."""

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Write one micro-batch of prepared rows. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, readings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``15 minutes``), or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(readings)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, _: self.absorb(batch))
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, readings: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(readings).awaitTermination()
