from __future__ import annotations

from datetime import datetime, timedelta
from itertools import islice

import pytest

from meterflow import Schedule, schemas
from meterflow.plans import catalog
from meterflow.plans.defaults import SCHEDULE
from meterflow.sinks.file_target import FileTarget
from meterflow.sinks.table import Table
from meterflow.sources.files import ParquetCatalog
from meterflow.streaming.energy import HourlyEnergyJob, MeterStatusJob
from meterflow.streaming.inbox import LandingZone, replay
from meterflow.streaming.intervals import (
    StreamingSyncJob,
    UpsertIntervalsJob,
    iter_schedules,
)
from meterflow.streaming.readings import IngestReadingsJob, MatchChannelsJob
from meterflow.streaming.voltage import AreaVoltageJob, VoltageAlarmsJob
from tests.builders import (
    METER_CODES_SCHEMA,
    at,
    make_df,
    make_meters_df,
    reading,
    make_readings_df,
    collect_sorted,
    make_reading_series,
)

JOB_FACTORIES = {
    "stream_intervals": lambda spark, path, tables: StreamingSyncJob(
        spark,
        path,
        lambda: tables.roster,
        lambda: tables.codes,
        FileTarget(spark, path, tables.checkpoints),
    ),
    "stream_upsert_intervals": lambda spark, path, tables: UpsertIntervalsJob(
        spark, path, tables.codes
    ),
    "stream_land_readings": lambda spark, path, tables: IngestReadingsJob(spark, path),
    "stream_match_channels": lambda spark, path, tables: MatchChannelsJob(spark, path),
    "stream_hourly_energy": lambda spark, path, tables: HourlyEnergyJob(
        spark, path, n_buckets=2
    ),
    "stream_meter_status": lambda spark, path, tables: MeterStatusJob(
        spark, path, tables.roster, SCHEDULE.clock
    ),
    "stream_area_voltage": lambda spark, path, tables: AreaVoltageJob(
        spark, path, tables.roster
    ),
    "stream_voltage_alarms": lambda spark, path, tables: VoltageAlarmsJob(spark, path),
}


@pytest.fixture
def inbox(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def feed(spark, inbox):
    """Return a helper that writes readings to the landing zone and runs a job on them."""

    def deliver_and_process(job, *readings: dict) -> None:
        readings_df = make_readings_df(spark, readings)
        inbox.deliver("energy_readings", readings_df.filter("phase IS NULL"))
        inbox.deliver("phase_readings", readings_df.filter("phase IS NOT NULL"))
        job.catch_up(inbox.stream())

    return deliver_and_process


def test_replay_limits_micro_batch_size(spark, tmp_path):
    energy_df = make_readings_df(
        spark, make_reading_series(1, "10:15", "kwh_imp", [1, 2, 3, 4])
    ).drop("phase")
    energy_df.repartitionByRange(4, "ts").write.parquet(
        f"{tmp_path}/energy_readings.parquet"
    )
    job = HourlyEnergyJob(spark, tmp_path / "job")
    replay(job, ParquetCatalog(spark, tmp_path), "energy_readings", batch_bytes=1)
    assert job.hours.version == 4
    assert collect_sorted(job.result()) == [(1, at("10:00"), 4, 10)]


def make_streaming_sync_job(spark, path, enrolled_ids: list[int]) -> StreamingSyncJob:
    def load_roster():
        return make_meters_df(spark, *enrolled_ids)

    target = FileTarget(spark, path)
    codes_df = make_df(spark, METER_CODES_SCHEMA, [])
    return StreamingSyncJob(
        spark, path, load_roster, lambda: codes_df, target, target.quarantine
    )


def test_sync_loads_newly_enrolled_meter_and_evicts_loaded_readings_from_state(
    spark, tmp_path, feed
):
    job = make_streaming_sync_job(spark, tmp_path, enrolled_ids := [1, 3])
    old_ts = "2023-05-20 10:00"
    unloadable_readings = reading(2, old_ts, "i_a", 2), reading(3, old_ts, "kwh_imp", 7)
    feed(job, reading(1, "11:00", "i_a", 1), *unloadable_readings)
    job.sync(Schedule(at("12:22")))
    assert job.pending.live.read().isEmpty()
    assert collect_sorted(job.pending.parked.read(), "meter_id") == [(2,), (3,)]

    enrolled_ids.append(2)
    overflow_readings = [
        reading(1, "12:15", measure, 10**11) for measure in ("i_a", "pf")
    ]
    feed(job, reading(3, old_ts, "i_a", 3), *overflow_readings)
    report_df = job.sync(Schedule(at("12:30"))).report
    assert collect_sorted(job.result(), "i_a", "kwh_imp") == [
        (1, None),
        (2, None),
        (3, 7),
    ]
    assert collect_sorted(job.quarantine.read(), "meter_id", "status") == [(1, "bad")]
    assert collect_sorted(job.pending.parked.read(), "meter_id") == [(1,)]
    stored_report_df = Table(
        spark, tmp_path / "reports" / "20230601T123000", report_df.schema
    ).read()
    assert collect_sorted(stored_report_df, "meter_id", "status") == [
        (1, "failed"),
        (2, "loaded"),
        (3, "loaded"),
    ]


def test_readings_after_cutoff_are_deferred_to_later_run(spark, tmp_path, inbox, feed):
    job = make_streaming_sync_job(spark, tmp_path, [1])
    target = job.target
    feed(
        job,
        *make_reading_series(1, "11:45", "i_a", [1, 2, 3]),
        reading(1, "12:00:20", "i_a", 9),
    )
    job.sync(Schedule(at("12:22")))
    assert collect_sorted(job.result(), "i_a") == [(1,), (2,)]

    job.run(inbox.stream(), [Schedule(at("12:30")), Schedule(at("12:45"))])
    assert collect_sorted(job.result(), "i_a") == [(1,), (2,), (3,)]
    assert collect_sorted(target.read_checkpoints()) == [(1, at("12:15"))]


def test_schedules_align_to_quarter_hours():
    clock_times = [at("12:22:30")]

    def fake_sleep(seconds: float) -> None:
        clock_times.append(clock_times[-1] + timedelta(seconds=seconds))

    schedules = islice(iter_schedules(SCHEDULE, lambda: clock_times[-1], fake_sleep), 3)
    assert [schedule.cutoff for schedule in schedules] == [
        at("12:00"),
        at("12:15"),
        at("12:30"),
    ]


def test_energy_is_emitted_only_after_matching_current_reading_arrives(
    spark, tmp_path, feed
):
    job = UpsertIntervalsJob(spark, tmp_path, make_df(spark, METER_CODES_SCHEMA, []))
    feed(job, reading(1, "10:00", "kwh_imp", 5))
    assert job.result().isEmpty()
    feed(job, reading(1, "10:00:20", "i_a", None), reading(1, "10:00", "kwh_imp", 4))
    assert collect_sorted(job.result(), "i_a", "kwh_imp") == [(None, 5)]


def test_batch_rewrites_only_affected_hour_and_bucket_partitions(spark, tmp_path, feed):
    job = HourlyEnergyJob(spark, tmp_path, n_buckets=4)
    feed(
        job,
        *(
            reading(meter_id, ts, "kwh_imp")
            for meter_id in range(20)
            for ts in ("09:15", "10:15")
        ),
    )
    dirs_before = set(job.hours.folders())
    feed(job, reading(1, "10:15", "kwh_imp", 3), reading(1, "11:00", "kwh_imp", 4))
    assert (len(dirs_before), len(dirs_before - set(job.hours.folders()))) == (8, 1)
    assert collect_sorted(job.result().filter("meter_id = 1"), "n_slots", "kwh") == [
        (1, 1),
        (2, 7),
    ]
    with pytest.raises(ValueError, match="number of buckets"):
        HourlyEnergyJob(spark, tmp_path, n_buckets=2)


def test_tables_hold_one_latest_row_per_key_after_each_batch(
    spark, tmp_path, inbox, feed
):
    upsert_job = UpsertIntervalsJob(
        spark, tmp_path / "wide", make_df(spark, METER_CODES_SCHEMA, [])
    )
    hourly_job = HourlyEnergyJob(spark, tmp_path / "h")
    match_job = MatchChannelsJob(spark, tmp_path / "m")

    def process_and_collect(*readings: dict) -> tuple:
        feed(upsert_job, *(row | {"received_at": "10:35"} for row in readings))
        hourly_job.catch_up(inbox.stream())
        match_job.catch_up(inbox.stream())
        tables = {
            "kwh_imp": upsert_job.intervals,
            "kwh": hourly_job.hours,
            "status": match_job.matches,
        }
        return tuple(
            [v for (v,) in collect_sorted(table.read(), column)]
            for column, table in tables.items()
        )

    first_batch = reading(1, "10:15", "i_a"), reading(1, "10:30", "kwh_imp", 5)
    assert process_and_collect(*first_batch) == ([None], [5], [None, "missing"])
    second_batch = reading(1, "10:30", "i_a"), reading(1, "10:15", "kwh_imp", 9)
    assert process_and_collect(*second_batch) == ([5, 9], [14], ["in_time", "in_time"])


@pytest.mark.parametrize("table", ["landed", "voltages"])
def test_late_reading_does_not_scan_other_hour_partitions(spark, tmp_path, feed, table):
    roster_df = make_df(spark, schemas.ROSTER, [])
    ingest_job = IngestReadingsJob(spark, tmp_path)
    voltage_job = AreaVoltageJob(spark, tmp_path, roster_df)
    job = ingest_job if table == "landed" else voltage_job
    feed(job, reading(1, "09:50", "v_a", 220), reading(1, "10:05", "v_a", 230))
    # Deliberately corrupt the other hour's file so that any scan of it fails.
    (other_hour_file,) = (tmp_path / table).glob("*/*/hour=9/*/*.parquet")
    original_bytes = other_hour_file.read_bytes()
    other_hour_file.write_bytes(bytes(len(original_bytes)))
    feed(job, reading(1, "10:05", "v_a", 230), reading(1, "10:10", "v_a", 270))
    other_hour_file.write_bytes(original_bytes)
    if table == "landed":
        assert collect_sorted(job.result(), "qty") == [(220,), (230,), (270,)]
    else:
        assert ("unknown", at("09:45"), 3, 1, 220, 270, 240.0) in collect_sorted(
            job.result()
        )


def test_late_voltage_breach_merges_alarms_across_midnight(spark, tmp_path, feed):
    job = VoltageAlarmsJob(spark, tmp_path)
    feed(
        job, reading(1, "2023-05-31 23:40", "v_a", 200), reading(1, "00:40", "v_b", 260)
    )
    assert job.result().count() == 2
    feed(job, reading(1, "00:10", "v_a", 0))
    assert collect_sorted(job.result()) == [
        (1, at("2023-05-31 23:40"), at("00:40"), 2, 0, 260)
    ]


def test_long_running_job_uses_wall_clock_time(spark, tmp_path, inbox):
    now: datetime = spark.sql("SELECT localtimestamp()").first()[0]
    age_by_meter = {
        1: timedelta(minutes=5),
        2: timedelta(hours=5),
        3: timedelta(days=-1),
    }
    readings = [
        reading(meter_id, now - age, "kwh_imp")
        for meter_id, age in age_by_meter.items()
    ]
    inbox.deliver("energy_readings", make_readings_df(spark, readings))

    job = MeterStatusJob(spark, tmp_path, make_meters_df(spark, *age_by_meter))
    query = job.start(inbox.stream("energy_readings"), every="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert collect_sorted(job.result(), "meter_id", "status") == [
        (1, "live"),
        (2, "silent"),
        (3, "never"),
    ]
