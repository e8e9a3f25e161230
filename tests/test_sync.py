from __future__ import annotations

import csv
import re
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterflow import Schedule, schemas
from meterflow.jobs import sync
from meterflow.jobs.sync import run_sync
from meterflow.operators import incremental
from meterflow.plans import sync as plans
from meterflow.sinks import csv_export
from meterflow.sinks.file_target import FileTarget
from meterflow.sinks.table import Table
from meterflow.sources.channels import SourceData
from meterflow.sources.files import FEED_SCHEMAS
from tests.awkward import CODES
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    make_meters_df,
    reading,
    make_readings_df,
    collect_sorted,
    make_reading_series,
    make_source,
    write_tables,
)
from tests.compare import assert_same_rows, get_physical_plan

NOON_SCHEDULE = Schedule(at("12:22:30"))


@pytest.fixture
def target(spark, tmp_path) -> FileTarget:
    return FileTarget(spark, tmp_path / "target")


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_new_meter_starts_one_interval_after_default_start(spark, target):
    source = make_source(
        spark, make_reading_series(1, "2023-05-18 00:00", "i_a", [1, 2])
    )
    run_sync(source, make_meters_df(spark, 1, 1, None), target, NOON_SCHEDULE)
    loaded_rows = collect_sorted(target.read_intervals(), "ts", "plant_number")
    assert loaded_rows == [(at("2023-05-18 00:15"), None)]


def test_extraction_window_bounds_are_inclusive(spark):
    checkpoints_df = make_df(
        spark, schemas.CHECKPOINTS, [(1, "11:00:45"), (1, "09:00"), (1, None)]
    )
    windows_df = incremental.build_extraction_windows(
        make_meters_df(spark, 1), checkpoints_df, NOON_SCHEDULE
    )
    timestamps = ["11:00", "11:14:59", "11:15", "12:00", "12:00:01"]
    readings_df = make_readings_df(spark, [reading(1, ts, "i_a") for ts in timestamps])
    classified_rows = collect_sorted(
        incremental.classify_readings(readings_df, windows_df), "ts", "status"
    )
    assert [status for _, status in classified_rows] == [
        "late",
        "late",
        "due",
        "due",
        "pending",
    ]


def test_interval_ending_on_month_boundary_is_partitioned_into_previous_month(
    spark, target
):
    source = make_source(
        spark, make_reading_series(1, "2023-05-31 23:45", "i_a", [1, 2, 3])
    )
    run_sync(source, make_meters_df(spark, 1), target, NOON_SCHEDULE)
    partitioned_rows = collect_sorted(
        target.intervals.read_partitioned(), "i_a", "period_month"
    )
    assert partitioned_rows == [(1, 5), (2, 5), (3, 6)]
    assert collect_sorted(target.read_checkpoints()) == [(1, at("00:15"))]


def test_rerun_with_same_run_time_is_idempotent(spark, tiny_dir, tmp_path):
    assert not plans.sync_intervals(spark, tiny_dir, out_dir=tmp_path).isEmpty()
    files_before = list_files(tmp_path)
    assert plans.sync_intervals(spark, tiny_dir, out_dir=tmp_path).isEmpty()
    assert list_files(tmp_path) == files_before


def test_incremental_runs_match_single_run_to_same_cutoff(spark, tmp_path):
    readings = [
        row
        for m in ("i_a", "kwh_imp")
        for row in make_reading_series(1, "09:00", m, range(20))
    ]
    source = make_source(spark, readings, [(1, "P1", "007")])
    roster_df = make_meters_df(spark, 1)
    incremental_target = FileTarget(spark, tmp_path / "a")
    full_target = FileTarget(spark, tmp_path / "b")
    for target, schedule in (
        (incremental_target, Schedule(at("10:40"))),
        (incremental_target, NOON_SCHEDULE),
        (full_target, NOON_SCHEDULE),
    ):
        run_sync(source, roster_df, target, schedule)
    assert_same_rows(incremental_target.read_intervals(), full_target.read_intervals())
    assert collect_sorted(incremental_target.read_checkpoints()) == [(1, at("12:00"))]


def test_crash_before_checkpoint_write_causes_no_data_loss_or_duplicates(
    spark, target, monkeypatch
):
    def simulate_crash(checkpoints_df):
        raise InterruptedError

    roster_df = make_meters_df(spark, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, "advance", simulate_crash)
        run_sync(
            make_source(spark, make_reading_series(1, "11:00", "i_a", [1, 2])),
            roster_df,
            target,
            NOON_SCHEDULE,
        )
    assert target.read_checkpoints().isEmpty()

    run_sync(
        make_source(spark, make_reading_series(1, "10:45", "i_a", [0, 9, 9])),
        roster_df,
        target,
        NOON_SCHEDULE,
    )
    assert collect_sorted(target.read_intervals(), "i_a") == [(0,), (1,), (2,)]
    assert collect_sorted(target.read_checkpoints()) == [(1, at("11:15"))]


def test_checkpoints_advance_monotonically(spark, target):
    target.advance(make_df(spark, schemas.CHECKPOINTS, [(1, "12:00"), (2, "10:00")]))
    checkpoints_df = make_df(
        spark, schemas.CHECKPOINTS, [(1, "11:00"), (2, "11:00"), (3, "11:00")]
    )
    target.advance(checkpoints_df)
    target.advance(checkpoints_df)
    expected = [(1, at("12:00")), (2, at("11:00")), (3, at("11:00"))]
    assert collect_sorted(target.read_checkpoints()) == expected
    assert target.checkpoints.version == 2


def test_meter_is_quarantined_from_first_invalid_row_until_fixed(spark, target):
    valid_readings = [
        *make_reading_series(1, "11:00", "i_a", [1, 2, 3]),
        *make_reading_series(2, "11:00", "i_a", [1, 10**11, 3]),
    ]
    with_one_invalid = [*valid_readings, reading(1, "11:15", "kwh_imp", 10**11)]
    roster_df = make_meters_df(spark, 1, 2, 3)

    result = run_sync(
        make_source(spark, with_one_invalid),
        roster_df,
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    report_rows = collect_sorted(
        result.report, "meter_id", "n_rows", "n_rejected", "status"
    )
    assert report_rows == [(1, 1, 2, "failed"), (2, 3, 0, "loaded"), (3, 0, 0, "empty")]
    run_sync(
        make_source(spark, with_one_invalid),
        roster_df,
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    assert collect_sorted(target.quarantine.read(), "i_a", "status") == [
        (2, "bad"),
        (3, "held"),
    ]
    assert collect_sorted(target.read_checkpoints()) == [
        (1, at("11:00")),
        (2, at("11:30")),
    ]
    assert target.read_intervals().count() == 4

    with_two_invalid = [*with_one_invalid, reading(1, "11:30", "pf", -(10**11))]
    run_sync(
        make_source(spark, with_two_invalid),
        roster_df,
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    run_sync(
        make_source(spark, valid_readings),
        make_meters_df(spark, 2),
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    assert collect_sorted(target.quarantine.read(), "i_a", "status") == [
        (2, "bad"),
        (3, "bad"),
    ]

    run_sync(
        make_source(spark, valid_readings),
        roster_df,
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    assert target.read_intervals().count() == 6
    assert target.quarantine.read().isEmpty()


def test_release_quarantine_recovers_from_crash_and_is_idempotent(
    spark, target, monkeypatch
):
    def make_source_with_energy(*energy_values):
        current_readings = make_reading_series(1, "11:00", "i_a", [1, 2, 3, 4])
        return make_source(
            spark,
            current_readings
            + make_reading_series(1, "11:00", "kwh_imp", energy_values),
        )

    def simulate_crash(checkpoints_df):
        raise InterruptedError

    run_sync(
        make_source_with_energy(1, 10**11, 1, 1),
        make_meters_df(spark, 1),
        target,
        NOON_SCHEDULE,
        target.quarantine,
    )
    revised_source = make_source_with_energy(10**11, 5, 10**11, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, "advance", simulate_crash)
        sync.release_quarantine(
            revised_source, target, target.quarantine, NOON_SCHEDULE
        )
    for _ in range(2):
        sync.release_quarantine(
            revised_source, target, target.quarantine, NOON_SCHEDULE
        )
        tables = target.intervals, target.checkpoints, target.quarantine
        assert [table.version for table in tables] == [2, 2, 2]
    assert collect_sorted(target.read_intervals(), "i_a", "kwh_imp") == [(1, 1), (2, 5)]
    assert collect_sorted(target.quarantine.read(), "i_a", "status") == [
        (3, "bad"),
        (4, "held"),
    ]
    assert collect_sorted(target.read_checkpoints()) == [(1, at("11:15"))]


@pytest.fixture
def scan_starts(monkeypatch) -> list:
    """Record the earliest timestamp bound that each run pushes down to the source scan."""
    lower_bounds = []
    original_due_intervals = SourceData.due_intervals

    def spy_due_intervals(source, windows):
        intervals_df = original_due_intervals(source, windows)
        pushed_bounds = re.findall(
            r"GreaterThanOrEqual\(ts,([^)]+)\)", get_physical_plan(intervals_df)
        )
        lower_bounds.append(at(min(pushed_bounds)) if pushed_bounds else None)
        return intervals_df

    monkeypatch.setattr(SourceData, "due_intervals", spy_due_intervals)
    return lower_bounds


def test_inactive_and_quarantined_meters_cause_no_rescan_until_they_resume(
    spark, tmp_path, scan_starts
):
    source_dir = tmp_path / "source"
    file_ids = count()
    tables_dir = write_tables(
        tmp_path / "tables", roster=[(n, n) for n in (1, 2, 3, 4)]
    )
    source_dir.mkdir()
    for name in ("meter_points", "accounts", "devices", "roster", "checkpoints"):
        (source_dir / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")

    def append_and_sync(run_time: str, *readings: dict):
        for (feed, schema), is_energy in zip(FEED_SCHEMAS.items(), (True, False)):
            arrow_table = make_arrow_table(
                schema, (r for r in readings if (r["phase"] is None) == is_energy)
            )
            (source_dir / f"{feed}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                arrow_table,
                source_dir / f"{feed}.parquet" / f"{next(file_ids)}.parquet",
            )
        options = {"schedule": Schedule(at(run_time)), "out_dir": tmp_path / "target"}
        return collect_sorted(
            plans.isolate_failures(spark, source_dir, **options), "i_a", "status"
        )

    old_ts = "2023-05-20 10:00"
    active_readings = make_reading_series(1, "12:00", "i_a", [10, 11])
    inactive_reading = reading(2, old_ts, "kwh_imp", 7)
    quarantined_readings = [
        reading(3, "2023-05-19 08:00", *measurement)
        for measurement in (("i_a", 30), ("pf", 10**11))
    ]
    assert append_and_sync(
        "12:22", *active_readings, inactive_reading, *quarantined_readings
    ) == [(10, "accepted"), (30, "bad")]
    late_readings = (
        reading(1, old_ts, "i_a"),
        reading(2, old_ts, "kwh_exp"),
        reading(3, "12:15", "i_a", 31),
    )
    assert append_and_sync("12:30", *late_readings) == [
        (11, "accepted"),
        (30, "bad"),
        (31, "held"),
    ]
    assert append_and_sync("12:45", reading(2, f"{old_ts}:30", "i_a", 20))[0] == (
        20,
        "accepted",
    )

    assert scan_starts == [at("2023-05-18 00:15"), at("12:00"), at(old_ts)]
    stored_df = FileTarget(spark, tmp_path / "target").read_intervals()
    assert collect_sorted(stored_df, "i_a", "kwh_imp", "kwh_exp")[2:] == [(20, 7, 1)]


def test_lagging_meter_does_not_widen_scan_for_up_to_date_meters(
    spark, tmp_path, scan_starts
):
    readings = [
        reading(n, ts, "i_a") for n in (1, 2) for ts in ("2023-05-20 10:00", "11:00")
    ]
    tables = {
        "roster": [(n, n) for n in (1, 2, 3)],
        "checkpoints": [(1, "2023-05-31 23:45")],
    }
    source_dir = write_tables(tmp_path / "source", readings, **tables)
    out_dir = tmp_path / "target"
    up_to_date_df = plans.sync_in_lanes(
        spark, source_dir, lane="level", out_dir=out_dir
    )
    assert collect_sorted(up_to_date_df, "meter_id", "lane", "last_ts") == [
        (1, "level", at("11:00"))
    ]
    for _ in range(2):
        both_lanes_df = plans.sync_in_lanes(
            spark, source_dir, lane="behind", out_dir=out_dir
        )
        assert collect_sorted(both_lanes_df, "meter_id") == [(1,), (2,), (2,)]
    assert scan_starts == [at("00:00"), at("2023-05-18 00:15"), at("12:00")]
    report_schema = schemas.build_schema(
        schemas.METERS, lane=schemas.STRING, n_rows=schemas.LONG
    )
    report_table = Table(
        spark, out_dir / "reports" / "behind" / "20230601T122230", report_schema
    )
    assert collect_sorted(report_table.read()) == [(3, "behind", 0)]


def test_missing_source_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        plans.sync_intervals(spark, tmp_path / "nowhere", out_dir=tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_renamed_source_column_fails_without_writing_output(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", [reading(1, "11:00", "i_a")], roster=[(1, 1)]
    )
    path = f"{source_dir}/phase_readings.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"qty": "value"}), path)
    with pytest.raises(schemas.MissingColumnsError, match="qty"):
        plans.sync_intervals(spark, source_dir, out_dir=tmp_path / "target")
    assert not (tmp_path / "target").exists()


def test_monthly_history_append_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_df = plans.write_monthly(spark, tiny_dir, out_dir=tmp_path)
    second_run_df = plans.write_monthly(spark, tiny_dir, out_dir=tmp_path)
    assert_same_rows(second_run_df.drop("n_appended"), first_run_df.drop("n_appended"))
    assert second_run_df.filter("n_appended != 0").isEmpty()


def test_report_path_contains_run_timestamp(spark, tiny_dir, tmp_path):
    files = plans.run_report(spark, tiny_dir, out_dir=tmp_path).inputFiles()
    assert files and all("/20230601T122230/" in file for file in files)


def test_csv_export_round_trips_codes_and_decimal_precision(spark, tmp_path):
    codes = [code for code in CODES if code] + ["end\n", "\rstart", 'quote"', ",", "  "]
    values = {
        "ts": "2024-03-10 02:30",
        "pf": "1E-18",
        "i_a": 0,
        "kwh_imp": "9" * 20 + ".5",
    }
    records = [
        {"meter_id": n, "plant_number": code, "contract_account": code, **values}
        for n, code in enumerate(codes)
    ]
    intervals_df = make_df(spark, schemas.INTERVALS, records)
    path = csv_export.export_csv(intervals_df, tmp_path, NOON_SCHEDULE)

    assert Path(path) == tmp_path / "202306011200" / "202306011215"
    assert_same_rows(
        csv_export.read_export(spark, path).select(intervals_df.columns), intervals_df
    )
    csv_rows = []
    for file in Path(path).glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert list(csv_rows[0]) == schemas.INTERVALS.names
    assert sorted(row["contract_account"] for row in csv_rows) == sorted(codes)
    assert {(row["pf"], row["v_a"]) for row in csv_rows} == {
        ("0.000000000000000001", "")
    }
