"""Check that each sketch estimate is within its error bound of the exact result."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.plans import sketches, sql
from tests.builders import TABLE_SCHEMAS, write_tables
from tests.compare import run_sql

RANK_ERROR = 0.005


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write more distinct meters and values than any sketch can represent exactly.

    Meters 0, 1 and 2 account for 1%, 0.7% and 0.4% of the rows, respectively.
    """
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 1000 < 10 THEN 0 WHEN id % 1000 < 17 THEN 1 WHEN id % 1000 < 21 THEN 2"
        " ELSE id END AS meter_id",
        "TIMESTAMP_NTZ '2023-05-30 12:00:00' + make_dt_interval(int(id % 3)) AS ts",
        "'v' AS channel",
        "0 AS phase",
        "CAST(230 + hash(id) / 1e8 AS DECIMAL(38, 18)) AS qty",
        "ts + make_dt_interval(0, 0, 0, hash(id, 1) % 5000) AS received_at",
    )
    readings = df.to(TABLE_SCHEMAS["phase_readings"]).toArrow()
    return write_tables(
        tmp_path_factory.mktemp("crowded"), phase_readings=readings.to_pylist()
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_key(table, n_keys: int) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    values_by_key = {row[:n_keys]: row[n_keys:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_quantiles(
    estimates: list[float], values: list[float], probabilities: list[float]
) -> None:
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert np.less(values, estimate).mean() <= probability + RANK_ERROR
        assert np.less_equal(values, estimate).mean() >= probability - RANK_ERROR


def test_distinct_meter_counts_are_within_tolerance(spark, folder):
    query = f"""
        SELECT channel, grain, date_trunc(grain, ts - INTERVAL 1 MINUTE)::DATE, count(*),
               count(DISTINCT meter_id)
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM {sql.READINGS})
        WHERE qty IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(run_sql(query, folder), 3)
    estimated = collect_by_key(
        sketches.approx_reporting_meters(spark, folder).toArrow(), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (n_readings, n_meters) in exact.items():
        assert estimated[key] == (n_readings, pytest.approx(n_meters, rel=0.05, abs=2))


def test_voltage_percentiles_are_within_rank_error(spark, folder):
    query = f"""
        SELECT {sql.AREA}, (ts - INTERVAL 1 MINUTE)::DATE, list(qty::VARCHAR::DOUBLE)
        FROM phase_readings LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id)
        WHERE channel = 'v' AND phase IN (0, 1, 2) AND {sql.IS_USABLE} GROUP BY ALL"""
    exact = collect_by_key(run_sql(query, folder), 2)
    estimated = collect_by_key(
        sketches.approx_voltage_percentiles(spark, folder).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        n_values, *quantiles = estimated[key]
        assert n_values == len(values)
        assert_quantiles(quantiles, values, [0.01, 0.5, 0.99])


def test_arrival_delay_percentiles_are_within_rank_error(spark, folder):
    query = f"""
        SELECT channel, received_at::DATE, list(date_diff('microsecond', ts, received_at) / 1e6)
        FROM {sql.READINGS} WHERE received_at IS NOT NULL GROUP BY ALL"""
    exact = collect_by_key(run_sql(query, folder), 2)
    estimated = collect_by_key(
        sketches.approx_arrival_delay(spark, folder).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        n_values, n_late, *quantiles = estimated[key]
        assert (n_values, n_late) == (len(values), sum(value > 900 for value in values))
        assert_quantiles(quantiles, values, [0.5, 0.95, 0.99])


def test_heavy_hitter_meters_are_detected_within_tolerance(spark, folder):
    query = f"""
        SELECT channel, meter_id, (sum(count(*)) OVER (PARTITION BY channel))::BIGINT, count(*)
        FROM {sql.READINGS} GROUP BY channel, meter_id"""
    exact = collect_by_key(run_sql(query, folder), 2)
    heavy_hitters = collect_by_key(
        sketches.approx_flooding_meters(spark, folder).toArrow(), 2
    )
    assert {
        key for key, (total, n) in exact.items() if n >= 0.01 * total
    } <= heavy_hitters.keys()
    for key, estimate in heavy_hitters.items():
        total, n_rows = exact[key]
        assert n_rows >= 0.005 * total
        assert estimate == (total, pytest.approx(n_rows, abs=0.005 * total))
