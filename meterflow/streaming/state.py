"""Time-partitioned tables that hold streaming state.

A micro-batch reads and overwrites only the partitions its rows belong to, so its cost scales with
the affected hours rather than the full history. The stored table is up to date after each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.skew import estimate_row_bytes
from meterflow.operators.volume import apply_bloom_filter, estimate_partition_count
from meterflow.sinks.table import Table

# Maximum number of appends to a partition before its files are compacted.
MAX_FOLDERS = 32


def shift_day_partitions(days: set[str], n_days: int) -> set[str]:
    """Return the given ``DailyTable`` partition names shifted forward by ``n_days``."""
    dates = (date.fromisoformat(day.removeprefix("day=")) for day in days)
    return {f"day={day + timedelta(days=n_days)}" for day in dates}


def to_day_partitions(hours: set[str]) -> set[str]:
    """Map ``HourlyTable`` partition names to the ``DailyTable`` partitions that cover them."""
    return {hour.partition("/")[0] for hour in hours}


class DailyTable(Table):
    """A table partitioned by the date of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str = "ts",
    ) -> None:
        super().__init__(spark, path, schema, {"day": F.col(time_column).cast("date")})


class HourlyTable(Table):
    """A table partitioned by the hour of ``time_column``, then by a hash bucket of the meter ID.

    More buckets reduce write amplification from late rows; use about one per 100,000 meters.
    The bucket count cannot change once the table has rows.

    Each task writes one file per hour in its data. ``merge`` and ``unseen`` range-partition by
    time, sized so that a task can hold its rows twice: to aggregate them and to sort them for
    writing. Rows that are not clustered by time should go through ``by_hour`` before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        n_buckets: int = 1,
        time_column: str = "ts",
    ) -> None:
        partition_exprs = {
            "day": F.col(time_column).cast("date"),
            "hour": F.hour(time_column),
            f"bucket_of_{n_buckets}": F.pmod(F.hash("meter_id"), n_buckets),
        }
        super().__init__(spark, path, schema, partition_exprs)
        self._order = time_column, "meter_id"
        if any(
            f"/bucket_of_{n_buckets}=" not in name
            for name in self._folders_at(self.version)
        ):
            raise ValueError(f"{path} was made with another number of buckets")

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        to_batch_schema: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> set[str]:
        """Upsert ``batch`` by overwriting the affected partitions, and return their names.

        ``combine`` must return one row per key, regardless of row order or duplicates.
        ``to_batch_schema`` converts stored rows to the batch's columns when the schemas differ.
        """
        affected_partitions = self.partitions_of(batch)
        stored_df = self.read(affected_partitions)
        union_df = to_batch_schema(stored_df).select(batch.columns).union(batch)
        n_tasks = estimate_partition_count(
            union_df, estimate_row_bytes(batch) + estimate_row_bytes(stored_df)
        )
        self.replace(
            combine(union_df.repartitionByRange(n_tasks, *self._order)),
            affected_partitions,
        )
        return affected_partitions

    def unseen(self, batch: DataFrame, partitions: set[str]) -> DataFrame:
        """Return the distinct rows of ``batch`` not yet in ``partitions``, using null-safe equality.

        A single shuffle both co-locates duplicates and clusters rows for writing. A Bloom filter
        prunes most stored rows beforehand, since the batch has no data for their meter and hour.
        """
        stored_df = self.read(partitions).select(batch.columns)
        key_hash = F.xxhash64("meter_id", *self._split.values())
        candidates_df = apply_bloom_filter(
            stored_df, key_hash, batch.select(key_hash.alias("digest"))
        )
        flagged_df = candidates_df.withColumn("seen", F.lit(True)).union(
            batch.withColumn("seen", F.lit(False))
        )
        n_tasks = estimate_partition_count(
            stored_df.union(batch), 2 * estimate_row_bytes(batch)
        )
        repartitioned_df = flagged_df.repartitionByRange(n_tasks, *self._order)
        distinct_df = repartitioned_df.groupBy(batch.columns).agg(
            F.expr("any(seen) AS seen")
        )
        return distinct_df.filter("NOT seen").drop("seen")

    def by_hour(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` on the partition columns so each task writes to few table partitions."""
        return (
            df.withColumns(self._split)
            .hint("rebalance", *self._split)
            .select(df.columns)
        )

    def land(self, df: DataFrame) -> None:
        """Append ``df`` and compact any partitions that have accumulated too many appends."""
        self.append(df)
        self.compact(MAX_FOLDERS)
