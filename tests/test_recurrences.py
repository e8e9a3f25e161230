"""Compare plans with sequential logic against iterative reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pytest

from meterflow.plans import consumption, sql, sync_steps
from tests.builders import QUARTER_HOUR, reading, collect_sorted, write_tables
from tests.compare import assert_same_rows, run_sql

START = datetime(2023, 5, 18)
LAST_RUN = datetime(2023, 6, 1, 12, 15)


@pytest.fixture(scope="module")
def off_grid_dir(tmp_path_factory) -> str:
    """Write out-of-order intervals at arbitrary minutes around the first and last runs."""
    rng = Random(0)
    readings = []
    for meter_id in range(40):
        for _ in range(60):
            ts = rng.choice((START, LAST_RUN)) + timedelta(
                minutes=rng.randrange(-300, 300)
            )
            delay = timedelta(seconds=rng.randrange(-600, 300 * meter_id + 1))
            readings.append(reading(meter_id, ts, "i_a", received_at=ts + delay))
    roster = [(meter_id, meter_id) for meter_id in range(39)]
    return write_tables(tmp_path_factory.mktemp("off_grid"), readings, roster=roster)


def simulate_runs(arrivals: dict[datetime, datetime]) -> list[tuple]:
    checkpoint, run_time, loaded_at = START, START, {}
    while run_time <= LAST_RUN:
        window_start, window_end = checkpoint + QUARTER_HOUR, run_time - QUARTER_HOUR
        due = [
            ts
            for ts, arrived_at in arrivals.items()
            if window_start <= ts <= window_end and arrived_at <= run_time
        ]
        loaded_at |= dict.fromkeys(due, run_time)
        checkpoint, run_time = max(due, default=checkpoint), run_time + QUARTER_HOUR

    def get_status(ts: datetime) -> str:
        return (
            "loaded"
            if ts in loaded_at
            else "lost" if ts < checkpoint + QUARTER_HOUR else "waiting"
        )

    return [
        (ts, arrived_at, loaded_at.get(ts), get_status(ts))
        for ts, arrived_at in arrivals.items()
    ]


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir", "off_grid_dir"])
def test_missed_late_intervals_match_run_by_run_simulation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    arrivals_query = f"""
        SELECT meter_id, {sql.MINUTE} AS ts, min(received_at) AS arrived_at FROM phase_readings
        WHERE channel = 'i' AND phase = 0 AND received_at IS NOT NULL
          AND ts >= '2023-05-18 00:15:00' AND meter_id IN {sql.ENROLLED_METERS} GROUP BY ALL"""
    arrivals = defaultdict(dict)
    for row in run_sql(arrivals_query, data_dir).to_pylist():
        arrivals[row["meter_id"]][row["ts"]] = row["arrived_at"]
    expected = sorted(
        (meter_id, *row)
        for meter_id in arrivals
        for row in simulate_runs(arrivals[meter_id])
    )
    assert {row[-1] for row in expected} == {"loaded", "lost", "waiting"}
    assert (
        collect_sorted(sync_steps.find_missed_late_intervals(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(
    ("tables", "batch_rows"), [("sample_dir", 10_000), ("awkward_dir", 7)]
)
def test_exponential_smoothing_matches_recurrence(
    spark, request, configure, tables, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    data_dir = request.getfixturevalue(tables)
    series_query = f"SELECT meter_id, slot, kwh::DOUBLE AS kwh FROM {sql.IMPORT_SERIES} ORDER BY slot"
    levels, expected = {}, []
    for row in run_sql(series_query, data_dir).to_pylist():
        previous_level = levels.get(row["meter_id"])
        level = (
            row["kwh"]
            if previous_level is None
            else 0.2 * row["kwh"] + 0.8 * previous_level
        )
        levels[row["meter_id"]] = level
        expected.append(row | {"smoothed_kwh": level, "expected_kwh": previous_level})
    assert_same_rows(
        consumption.smooth_load(spark, data_dir), pa.Table.from_pylist(expected)
    )
