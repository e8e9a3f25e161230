from __future__ import annotations

from pathlib import Path

import pytest

from meterflow import schemas
from meterflow.jobs import maintenance
from meterflow.sinks.file_target import FileTarget, interval_table
from meterflow.sinks.filesystem import HadoopDirectory
from tests.builders import (
    METER_CODES_SCHEMA,
    at,
    make_df,
    make_meters_df,
    reading,
    collect_sorted,
    make_reading_series,
    make_source,
)

APRIL_PARTITIONS = {"period_year=2023/period_month=4"}
STORED_ROWS = [
    {"meter_id": meter_id, "ts": ts, "i_a": current, "plant_number": plant_number}
    for meter_id, ts, current, plant_number in [
        (1, "2023-04-10 00:00", 1, "OLD"),
        (1, "2023-05-10 00:00", 2, None),
        (1, "2023-06-01 00:00", 3, None),
        (1, "2023-06-01 00:00", 4, None),
        (1, "2023-06-01 00:15", 5, None),
        (2, "2023-06-01 00:15", 6, None),
    ]
]


@pytest.fixture
def table(spark, tmp_path):
    return FileTarget(spark, tmp_path).intervals.start_with(
        make_df(spark, schemas.INTERVALS, STORED_ROWS)
    )


def read_currents(table) -> list:
    return [current for (current,) in collect_sorted(table.read(), "i_a")]


def run_reload(spark, table) -> None:
    readings = [reading(1, "00:00", "i_a", 30), reading(1, "00:30:59", "i_a", 40)]
    readings += [reading(1, "00:31", "i_a", 50), reading(2, "00:15", "i_a", 60)]
    source = make_source(spark, readings)
    roster_df = make_meters_df(spark, 1)
    maintenance.reload_time_range(
        source, roster_df, table, at("2023-05-31 23:00"), at("00:30")
    )


def test_reload_is_idempotent_and_leaves_other_partitions_unchanged(spark, table):
    april_dirs = table.folders(APRIL_PARTITIONS)
    for _ in range(2):
        run_reload(spark, table)
        assert read_currents(table) == [1, 2, 6, 30, 40]
    assert table.folders(APRIL_PARTITIONS) == april_dirs


def test_interrupted_reload_preserves_existing_rows(spark, table, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(HadoopDirectory, "create_text", raise_interrupted)
    with pytest.raises(InterruptedError):
        run_reload(spark, table)
    assert read_currents(table) == [1, 2, 3, 4, 5, 6]


def test_repair_upserts_one_row_per_key_and_is_idempotent(spark, table):
    source = make_source(
        spark, make_reading_series(1, "2023-05-31 23:45", "i_a", [7, 4, 5, 8])
    )
    checkpoints_df = make_df(spark, schemas.CHECKPOINTS, [(1, "00:15")])
    repairs_df = maintenance.repair_intervals(source, checkpoints_df, table)
    assert collect_sorted(repairs_df, "i_a", "action") == [(4, "update"), (7, "insert")]
    assert read_currents(table) == [1, 2, 4, 5, 6, 7]

    version = table.version
    assert maintenance.repair_intervals(source, checkpoints_df, table).isEmpty()
    assert table.version == version


def test_repair_skips_intervals_before_since(spark, table):
    source = make_source(
        spark, make_reading_series(1, "2023-05-31 23:45", "i_a", [7, 4, 5])
    )
    checkpoints_df = make_df(spark, schemas.CHECKPOINTS, [(1, "00:15")])
    maintenance.repair_intervals(source, checkpoints_df, table, since=at("00:00:30"))
    assert read_currents(table) == [1, 2, 4, 5, 6]


def test_repair_prunes_partitions_absent_from_source(spark, table):
    # Deliberately corrupt the April files so the test fails if they are read.
    for file in Path(table.path, *table.folders(APRIL_PARTITIONS)).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    checkpoints_df = make_df(spark, schemas.CHECKPOINTS, [(1, "00:15")])
    source = make_source(spark, [reading(1, "00:15", "i_a", 9)])
    assert collect_sorted(
        maintenance.repair_intervals(source, checkpoints_df, table), "i_a"
    ) == [(9,)]


def test_archive_recovers_from_interruption_and_preserves_duplicates(
    spark, table, tmp_path, monkeypatch
):
    def raise_interrupted(partitions):
        raise InterruptedError

    table.append(make_df(spark, schemas.INTERVALS, STORED_ROWS[:1]))
    archive = interval_table(spark, tmp_path / "archive")
    june_dirs = table.folders({"period_year=2023/period_month=6"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "drop", raise_interrupted)
        maintenance.archive_expired_months(table, archive, at("2024-05-31 00:00"))
    for _ in range(2):
        maintenance.archive_expired_months(table, archive, at("2024-05-31 00:00"))
        assert (read_currents(archive), read_currents(table)) == (
            [1, 1, 2, 3, 4],
            [5, 6],
        )
    assert (table.folders(), archive.version) == (june_dirs, 1)


def test_deduplicates_table_in_place(table):
    original_df = table.read()
    maintenance.deduplicate_intervals(original_df, table)
    assert read_currents(table) == [1, 2, 4, 5, 6]
    assert original_df.count() == len(STORED_ROWS)


def test_backfill_fills_only_missing_codes_and_is_idempotent(spark, table):
    codes_df = make_df(spark, METER_CODES_SCHEMA, [(1, "NEW", None)])
    april_dirs = table.folders(APRIL_PARTITIONS)
    maintenance.backfill_interval_codes(table, codes_df)
    plant_numbers = [
        plant_number
        for _, plant_number in collect_sorted(table.read(), "i_a", "plant_number")
    ]
    assert plant_numbers == ["OLD", "NEW", "NEW", "NEW", "NEW", None]
    assert table.folders(APRIL_PARTITIONS) == april_dirs

    version = table.version
    assert (
        maintenance.backfill_interval_codes(table, codes_df).filter("changed").isEmpty()
    )
    assert table.version == version


def test_rebuilt_checkpoints_match_stored_rows(spark, table, tmp_path):
    checkpoint_table = FileTarget(spark, tmp_path).checkpoints
    old_checkpoints_df = make_df(
        spark, schemas.CHECKPOINTS, [(1, "09:00"), (3, "09:00")]
    )
    maintenance.rebuild_checkpoints(table.read(), old_checkpoints_df, checkpoint_table)
    assert collect_sorted(checkpoint_table.read()) == [
        (1, at("00:15")),
        (2, at("00:15")),
    ]
