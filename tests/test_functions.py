from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from meterflow import Schedule, schemas
from meterflow.functions import clock, text
from meterflow.schedule import parse_minute
from tests.builders import at, make_df


def apply_column_function(spark, function, data_type, values) -> list:
    df = make_df(
        spark, schemas.build_schema(value=data_type), [(value,) for value in values]
    )
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_text_uses_exact_plain_notation(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    longest_value = "-99999999999.999999999999999999"
    expected = {
        **{
            value: value
            for value in ("0", "100", "0.5", "-0.25", "0.0000001", longest_value, None)
        },
        **{"12.340": "12.34", "100000000000": "#", "-100000000000": "#"},
    }
    assert apply_column_function(
        spark, text.decimal_text, schemas.QUANTITY, expected
    ) == list(expected.values())


def test_cutoff_lags_run_time_by_one_to_two_steps(spark):
    run_times = [at("12:15:00"), at("12:29:59"), at("12:30:00")]
    expected = [at("12:00"), at("12:00"), at("12:15")]
    assert [Schedule(run_time).cutoff for run_time in run_times] == expected
    assert (
        apply_column_function(spark, clock.run_cutoff, schemas.TIMESTAMP_NTZ, run_times)
        == expected
    )


def test_schedule_rejects_timezone_aware_time_and_invalid_step():
    with pytest.raises(ValueError, match="without a zone"):
        Schedule(datetime.now(timezone.utc))
    with pytest.raises(ValueError, match="step"):
        Schedule(at("12:00"), step_minutes=0)


def test_first_minute_of_month_maps_to_previous_month_partition(spark):
    timestamps = [
        "2024-01-01 00:00",
        "2023-06-01 00:00:59",
        "2023-06-01 00:01",
        "2024-03-01 00:00",
    ]
    df = make_df(
        spark,
        schemas.build_schema(ts=schemas.TIMESTAMP_NTZ),
        [(ts,) for ts in timestamps],
    )
    periods = [
        row[1:] for row in df.withColumns(clock.month_partition_columns()).collect()
    ]
    assert periods == [(2023, 12), (2023, 5), (2023, 6), (2024, 2)]


def test_is_month_end_handles_leap_years(spark):
    days = ["2024-02-28", "2024-02-29", "2023-02-28", "2023-12-31"]
    assert apply_column_function(
        spark, clock.is_month_end, schemas.TIMESTAMP_NTZ, days
    ) == [False, True, True, True]


def test_monday_midnight_belongs_to_previous_week(spark):
    timestamps = ["2023-05-29 00:00", "2023-05-29 00:15"]
    weeks = apply_column_function(
        spark, clock.interval_week, schemas.TIMESTAMP_NTZ, timestamps
    )
    assert weeks == [date(2023, 5, 22), date(2023, 5, 29)]
    assert apply_column_function(
        spark, clock.is_weekend, schemas.TIMESTAMP_NTZ, timestamps
    ) == [True, False]
    assert apply_column_function(
        spark, clock.quarter_of_day, schemas.TIMESTAMP_NTZ, timestamps
    ) == [95, 0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_timezone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = [
        "2024-03-10 02:22:30",
        "1969-12-31 23:59:59.999999",
        "2024-11-03 01:45",
    ]
    floors = [at("2024-03-10 02:15"), at("1969-12-31 23:45"), at("2024-11-03 01:45")]
    ceilings = [at("2024-03-10 02:30"), at("1970-01-01 00:00"), at("2024-11-03 01:45")]
    assert (
        apply_column_function(
            spark, clock.floor_interval, schemas.TIMESTAMP_NTZ, timestamps
        )
        == floors
    )
    assert (
        apply_column_function(
            spark,
            lambda ts: clock.bucket_start(ts, 15),
            schemas.TIMESTAMP_NTZ,
            timestamps,
        )
        == floors
    )
    assert (
        apply_column_function(
            spark, clock.ceil_interval, schemas.TIMESTAMP_NTZ, timestamps
        )
        == ceilings
    )
    day_first = apply_column_function(
        spark,
        lambda ts: text.format_timestamp(ts, True),
        schemas.TIMESTAMP_NTZ,
        timestamps,
    )
    assert day_first == ["10/03/2024 02:22", "31/12/1969 23:59", "03/11/2024 01:45"]


def test_timestamp_parsing_accepts_colon_or_dot_separator(spark):
    inputs = ["2023-05-18 00:15", "2023-05-18 00.15", "  2023-05-18 00:15 "]
    expected = [at("2023-05-18 00:15")] * 3
    assert (
        apply_column_function(spark, text.parse_timestamp, schemas.STRING, inputs)
        == expected
    )
    assert list(map(parse_minute, inputs)) == expected


@pytest.mark.parametrize(
    "malformed",
    ["", "2023-02-30 00:00", "2023-05-18 24:00", "2023-05-18 00:15:00", "18/05/2023"],
)
def test_timestamp_parsing_rejects_malformed_input(spark, malformed):
    assert apply_column_function(
        spark, text.parse_timestamp, schemas.STRING, [malformed]
    ) == [None]
    with pytest.raises(ValueError):
        parse_minute(malformed)
