from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import month_partition_columns
from meterflow.sinks import scratch
from meterflow.sinks.filesystem import HadoopDirectory
from meterflow.sinks.table import Table
from tests.builders import make_df, collect_sorted

MAY, JUNE = "2023-05-20 10:00", "2023-06-20 10:00"
IN_MAY, IN_JUNE = ({f"period_year=2023/period_month={month}"} for month in (5, 6))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, schemas.ENERGY_CHANNEL, values)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    empty_table = Table(
        spark, tmp_path / "a table", schemas.ENERGY_CHANNEL, month_partition_columns()
    )
    return empty_table.start_with(rows((1, MAY, 1), (2, JUNE, 2)))


def collect_quantities(rows) -> list:
    return [qty for (qty,) in collect_sorted(rows, "qty")]


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Table(
        spark, tmp_path / "new", schemas.ENERGY_CHANNEL, month_partition_columns()
    )
    assert table.read().schema == schemas.ENERGY_CHANNEL
    assert table.read().isEmpty() and table.version == 0
    assert not (tmp_path / "new").exists()


def test_failed_write_preserves_previous_version(table):
    failing_df = table.read().withColumn(
        "qty", F.expr("if(qty > 1, raise_error('stop'), qty)")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert collect_quantities(table.read()) == [1, 2]


def test_reads_are_snapshot_isolated(table, rows):
    snapshot_df = table.read()
    table.replace(rows((3, MAY, 3)))
    assert (collect_quantities(snapshot_df), collect_quantities(table.read())) == (
        [1, 2],
        [3],
    )
    assert len(table.unused_folders()) == 2


def test_partition_overwrite_preserves_other_partitions(table, rows):
    june_dirs = table.folders(IN_JUNE)
    table.replace(rows(), IN_MAY)
    assert table.folders() == june_dirs


def test_partition_overwrite_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((3, JUNE, 3)), IN_MAY)
    assert collect_quantities(table.read()) == [1, 2]


def test_append_new_skips_existing_keys_but_returns_all_rows(table, rows):
    batch_df = rows((1, MAY, 7), (3, MAY, 8))
    assert collect_quantities(table.append_new(batch_df)) == [7, 8]
    version = table.version
    table.append_new(batch_df)
    assert (collect_quantities(table.read()), table.version) == ([1, 2, 8], version)


def test_append_with_overlapping_keys_writes_each_row_once(spark, table, rows):
    table.append_new(rows((1, MAY, 7), (3, MAY, 8)))
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(table.path)
    assert collect_quantities(all_files_df) == [1, 2, 7, 8]


def test_latest_version_is_resolved_without_directory_listing(
    spark, table, monkeypatch
):
    for version in range(2, 1001):
        Path(table.path, "_versions", f"{version:010d}.json").write_text("[]")
    monkeypatch.delattr(HadoopDirectory, "glob")
    assert table.version == Table(spark, table.path, table.schema).version == 1000


def test_upsert_replaces_all_rows_with_matching_key(table, rows):
    table.append(rows((1, MAY, 5), (4, MAY, 4)))
    table.upsert(rows((1, MAY, 9)))
    assert collect_quantities(table.read()) == [2, 4, 9]


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    table.append(rows((1, MAY, 5)))
    june_dirs = table.folders(IN_JUNE)
    table.compact()
    assert (len(table.folders(IN_MAY)), table.folders(IN_JUNE)) == (1, june_dirs)
    assert collect_quantities(table.read()) == [1, 2, 5]


def test_overwrite_conflicts_with_concurrent_append(spark, table, rows):
    stale_df = table.read(IN_MAY)
    Table(spark, table.path, table.schema, month_partition_columns()).append(
        rows((3, MAY, 3))
    )
    with pytest.raises(FileExistsError, match="another writer"):
        table.replace(stale_df, IN_MAY)
    assert collect_quantities(table.read()) == [1, 2, 3]


def test_second_commit_of_same_version_fails(spark, tmp_path):
    directory = HadoopDirectory(spark, tmp_path)
    directory.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "second")
    assert directory.read_text("1.json") == "first"


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    directory = HadoopDirectory(spark, tmp_path)
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(directory.create_text, f"{n // 8}.json", str(n))
            for n in range(240)
        ]
    successful_writers = [
        str(n) for n, future in enumerate(futures) if not future.exception()
    ]
    assert successful_writers == [
        directory.read_text(f"{version}.json") for version in range(30)
    ]


def test_materialize_writes_under_checkpoint_dir(spark, rows):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    for file in scratch.materialize(rows((1, MAY, 1))).inputFiles():
        assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.meterflow.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_dir(spark)
