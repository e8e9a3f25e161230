"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so a failure in between
loses data. Here every write goes to its own folder, and a small manifest file then lists the
folders that make up the new table version::

    <table>/write=w1f.../period_year=2023/period_month=5/part-*.parquet
    <table>/_versions/0000000007.json

Readers use the latest manifest. Data files are never modified or deleted, so a DataFrame keeps a
consistent snapshot of the version it was read from. If two writers conflict on HDFS or a local
disk, the later one fails and can be retried. On an object store, run one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.incremental import get_batch_windows, prefilter_by_windows
from meterflow.operators.skew import lookup_join
from meterflow.schemas import INTERVAL_KEY, TIMESTAMP_NTZ
from meterflow.sinks.filesystem import HadoopDirectory

# Quantities take 16 bytes each with no dictionary encoding; the default codec compresses them poorly.
COMPRESSION_CODEC = "zstd"


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


class Table:
    """A versioned, optionally partitioned Parquet table with an explicit schema.

    ``partition_exprs`` maps partition column names to expressions over the schema; the values must
    be non-null numbers or dates. A partition is identified by its path, such as ``day=2023-05-31``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_exprs: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._split = dict(partition_exprs or {})
        self._root = HadoopDirectory(spark, path)
        self._versions = HadoopDirectory(spark, f"{self.path}/_versions")
        self._last_read: int | None = None
        self._known_version = 0

    @property
    def version(self) -> int:
        """The number of commits so far, found by exponential search to avoid a file listing."""
        step = 1
        while self._versions.exists(_version_filename(self._known_version + step)):
            self._known_version, step = self._known_version + step, 2 * step
        while step := step // 2:
            self._known_version += step * self._versions.exists(
                _version_filename(self._known_version + step)
            )
        return self._known_version

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current version's data folders, optionally limited to ``partitions``."""
        self._last_read = self.version
        active_folders = self._folders_at(self._last_read)
        return [
            folder
            for folder in active_folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted folders, which can be deleted once no job is running."""
        return sorted(set(self._folders_of("write=*")) - set(self.folders()))

    def partitions(self) -> Counter[str]:
        """Return the number of data folders in each non-empty partition."""
        return Counter(map(_parse_partition, self.folders()))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions in ``df``. They are date-based, so the collect stays small."""
        if not self._split:
            return {""}
        partition_df = df.select(
            *(expr.alias(name) for name, expr in self._split.items())
        )
        partition_specs = (
            row.asDict().items() for row in partition_df.distinct().collect()
        )
        return {
            "/".join(f"{name}={value}" for name, value in spec)
            for spec in partition_specs
        }

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        parts = [
            F.concat(F.lit(f"{name}="), expr.cast("string"))
            for name, expr in self._split.items()
        ]
        return F.concat_ws("/", *parts)

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.partition_name().isin(*partitions)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        return self._read(self.folders(partitions))

    def read_partitioned(self) -> DataFrame:
        """Read the current version with its partition columns, which allows partition pruning."""
        return self._scan(self.folders()).select(*self.schema.names, *self._split)

    def start_with(self, df: DataFrame) -> Table:
        """Initialize the table with ``df``, unless it already has a version."""
        if not self.version:
            self.replace(df)
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        if new_folders := self._write(df):
            self._publish(new_folders, replaced=())

    def append_new(self, df: DataFrame, windows: DataFrame | None = None) -> DataFrame:
        """Append rows with a new (meter_id, ts) key; return all input rows, read from storage.

        ``windows`` bounds each meter's rows by ``lo`` and ``hi``. If given, ``df`` is computed and
        written only once, and only existing keys in those windows are checked. The table must be
        partitioned by day or a coarser period.
        """
        existing_keys = None
        if self.folders():
            windows = get_batch_windows(df) if windows is None else windows
            days_expr = (
                "array_append(sequence(min(lo), max(hi), INTERVAL 1 DAY), max(hi))"
            )
            candidate_partitions = self.partitions_of(
                windows.filter("lo <= hi").selectExpr(f"explode({days_expr}) AS ts")
            )
            existing_keys, _ = prefilter_by_windows(
                self.read(candidate_partitions).select(INTERVAL_KEY), windows
            )
        if existing_keys is None or existing_keys.isEmpty():
            new_folders, skipped_folders = self._write(df), []
        else:
            flagged_keys = existing_keys.distinct().withColumn("known", F.lit(True))
            new_folders, skipped_folders = self._write_apart(
                df.join(flagged_keys, INTERVAL_KEY, "left")
            )
        if new_folders:
            self._publish(new_folders, replaced=())
        return self._read(new_folders + skipped_folders)

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        if partitions is not None and not partitions:
            return
        new_folders = self._write(df)
        if partitions is not None and any(
            _parse_partition(f) not in partitions for f in new_folders
        ):
            raise ValueError(
                "some rows lie outside the partitions that they are to replace"
            )
        self._publish(new_folders, replaced=partitions)

    def replace_touched(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if new_folders := self._write(df):
            self._publish(new_folders, replaced=set(map(_parse_partition, new_folders)))

    def replace_if_different(self, df: DataFrame) -> None:
        """Overwrite the whole table, unless it already contains exactly the rows of ``df``."""
        if self.version:
            columns = self.schema.names
            old_df = self.read().selectExpr(*columns, "-1 AS n")
            new_df = df.selectExpr(*columns, "1")
            if (
                old_df.union(new_df)
                .groupBy(columns)
                .agg(F.sum("n").alias("n"))
                .filter("n != 0")
                .isEmpty()
            ):
                return
        self.replace(df)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop partitions from the table. Their files remain in storage as unused folders."""
        if partitions:
            self._publish([], replaced=partitions)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with the same (meter_id, ts) key."""
        affected_partitions = self.partitions_of(df)
        unchanged_df = lookup_join(
            self.read(affected_partitions),
            df.select(INTERVAL_KEY),
            "left_anti",
            INTERVAL_KEY,
        )
        self.replace(
            unchanged_df.unionByName(df.select(self.schema.names)), affected_partitions
        )

    def compact(self, max_folders: int = 1) -> None:
        """Rewrite partitions that appends have fragmented into more than ``max_folders`` folders.

        Each new file covers its own time range, so a scan for recent rows can skip most files.
        """
        if fragmented := {
            name for name, count in self.partitions().items() if count > max_folders
        }:
            df = self.read(fragmented)
            timestamp_columns = [
                field.name for field in self.schema if field.dataType == TIMESTAMP_NTZ
            ]
            self.replace(
                df.orderBy(*timestamp_columns[:1], self.schema.names[0]), fragmented
            )

    def _folders_at(self, version: int) -> list[str]:
        return (
            json.loads(self._versions.read_text(_version_filename(version)))
            if version
            else []
        )

    def _folders_of(self, write_pattern: str) -> list[str]:
        return self._root.glob(
            "/".join([write_pattern, *(f"{name}=*" for name in self._split)])
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return (
                self.spark.range(1)
                .selectExpr(*null_exprs)
                .withColumns(self._split)
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _read(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).drop("write", *self._split)

    def _laid_out(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs).withColumns(self._split)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = self._root.new_subfolder("write=w")
        self._laid_out(df).write.partitionBy(*self._split).parquet(
            write_dir.path, compression=COMPRESSION_CODEC
        )
        if not (new_folders := self._folders_of(write_dir.name)):
            write_dir.remove()
        return new_folders

    def _write_apart(self, df: DataFrame) -> tuple[list[str], list[str]]:
        """Write new and ``known`` rows separately in a single pass; return the folders of each."""
        staging_dir = self._root.new_subfolder("_draft-")
        output_df = self._laid_out(df, "known IS NOT NULL AS known")
        output_df.write.partitionBy("known", *self._split).parquet(
            staging_dir.path, compression=COMPRESSION_CODEC
        )
        new_dir, known_dir = (
            staging_dir.split_off(f"known={flag}", "write=w")
            for flag in ("false", "true")
        )
        staging_dir.remove()
        return self._folders_of(new_dir), self._folders_of(known_dir)

    def _publish(
        self, new_folders: list[str], replaced: Collection[str] | None
    ) -> None:
        """Commit the version after the one last read; fail if another writer already has."""
        version = self.version if self._last_read is None else self._last_read
        self._last_read = None
        previous_folders = [] if replaced is None else self._folders_at(version)
        retained_folders = [
            folder
            for folder in previous_folders
            if _parse_partition(folder) not in replaced
        ]
        self._versions.create_text(
            _version_filename(version + 1),
            json.dumps(retained_folders + new_folders, indent=0),
        )
