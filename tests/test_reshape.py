from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow import schemas
from meterflow.operators import reshape
from meterflow.operators.readings import MEASURE_SOURCES
from meterflow.plans import sql
from tests.builders import (
    at,
    make_df,
    reading,
    make_readings_df,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql


def pivot_measures(spark, **quantities) -> list[dict]:
    """Pivot one minute of readings and return the non-null measures of each wide row."""
    readings = [
        reading(1, "10:00", measure, qty) for measure, qty in quantities.items()
    ]
    rows = (
        reshape.pivot_readings(make_readings_df(spark, readings))
        .drop("meter_id", "ts")
        .collect()
    )
    return [
        {name: v for name, v in row.asDict().items() if v is not None} for row in rows
    ]


def test_pivot_emits_no_row_without_phase_a_current(spark):
    assert pivot_measures(spark, **dict.fromkeys(schemas.MEASURES[1:], 1)) == []


@pytest.mark.parametrize(
    ("others", "expected"),
    [
        ({}, {}),
        ({"v_b": 1, "v_c": 2}, {}),
        ({"v_a": None, "v_b": 1}, {"v_b": 1}),
        ({"kvarh_imp": 1, "kvarh_exp": 2, "ang_b": 3}, {}),
        ({"ang_a": None, "kvarh_exp": 2}, {}),
        ({"ang_a": None, "kvarh_imp": None, "kvarh_exp": 2}, {"kvarh_exp": 2}),
        ({"kwh_exp": 2}, {}),
        ({"kwh_imp": None, "kwh_exp": 2}, {"kwh_exp": 2}),
        ({"pf_a": 1, "pf_b": 1, "pf_c": 1}, {}),
    ],
)
def test_measure_requires_parent_readings_but_allows_null_parent_values(
    spark, others, expected
):
    assert pivot_measures(spark, i_a=None, **others) == [expected]


def test_pivot_groups_readings_by_minute_and_keeps_max_value(spark):
    readings = [
        reading(1, "11:30:05", "i_a", 1),
        reading(1, "11:30:06", "i_a", 2),
        reading(1, "11:30:40", "v_a", 230),
    ]
    wide_df = reshape.pivot_readings(make_readings_df(spark, readings))
    assert collect_sorted(wide_df, "ts", "i_a", "v_a") == [(at("11:30"), 2, 230)]


def test_projection_applies_column_name_mapping(spark):
    intervals_df = make_df(
        spark, schemas.INTERVALS, [{"meter_id": 1, "pf": "0.90", "i_a": "1.5"}]
    )
    projected_df = reshape.project_intervals(
        intervals_df, as_text=True, names={"pf": "cos_phi"}
    )
    assert collect_sorted(projected_df, "cos_phi", "i_a") == [("0.9", 1.5)]


reading_strategy = st.builds(
    reading,
    st.integers(1, 2),
    st.sampled_from(["10:00", "10:00:59", "10:01"]),
    st.sampled_from([*MEASURE_SOURCES, "i_a", "ang_a"]),
    st.none() | st.integers(-3, 3),
)


@settings(max_examples=12, deadline=None, database=None)
@given(readings=st.lists(reading_strategy, min_size=20, max_size=80))
def test_pivot_matches_nested_left_joins(spark, tmp_path_factory, readings):
    data_dir = write_tables(tmp_path_factory.mktemp("tables"), readings)
    expected = run_sql(
        f"SELECT meter_id, ts, {sql.MEASURES} FROM {sql.wide_rows()}", data_dir
    )
    wide_df = reshape.pivot_readings(make_readings_df(spark, readings))
    assert_same_rows(wide_df.select(expected.column_names), expected)
