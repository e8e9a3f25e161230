"""Check that full-history jobs minimize shuffles and keep task sizes bounded."""

from __future__ import annotations

import re

import pytest

from meterflow.operators import volume
from meterflow.operators.skew import BROADCAST_BYTES_KEY
from meterflow.plans import catalog
from tests.builders import at, reading, make_reading_series, write_tables
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

METER_IDS = range(12)


def time_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle keyed on ``ts``, ``slot`` or ``hour``."""
    shuffles = re.findall(
        r"Arguments: (?:hash|range)partitioning\((.*), (\d+)\),", plan
    )
    return [int(n) for keys, n in shuffles if re.search(r"\b(ts|slot|hour)#", keys)]


def meter_shuffle_partition_counts(plans: list[str]) -> list[int]:
    """Return the partition count of each shuffle keyed on ``meter_id`` alone."""
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(meter_id#\w+, (\d+)\)", "".join(plans))
    ]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory) -> str:
    """Write three hours of on-time readings, plus a late duplicate and correction per meter."""
    readings = [
        row | {"received_at": row["ts"]}
        for meter_id in METER_IDS
        for measure in ("i_a", "v_a", "kwh_imp", "kwh_exp")
        for row in make_reading_series(
            meter_id, "2023-05-31 16:00", measure, [meter_id + 1] * 12
        )
    ]
    late_readings = [
        reading(meter_id, "2023-05-31 16:00", "kwh_imp", qty, at("09:00"))
        for meter_id in METER_IDS
        for qty in (meter_id + 1, 99)
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        readings + late_readings,
        meter_points=[(meter_id, meter_id, meter_id) for meter_id in METER_IDS[1:]],
        accounts=[(meter_id, f"account {meter_id}") for meter_id in METER_IDS],
        devices=[(meter_id, f"plant {meter_id}") for meter_id in METER_IDS],
        roster=[(meter_id, meter_id) for meter_id in METER_IDS[:8]],
        account_roster=[(meter_id, meter_id) for meter_id in METER_IDS[4:]],
        checkpoints=[(meter_id, "2023-05-31 17:00") for meter_id in METER_IDS],
    )


@pytest.fixture
def plans_of(spark, fleet_dir, configure, monkeypatch):
    """Return a helper that runs a plan with small tasks, checks it and returns its physical plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(volume.TASK_BYTES_KEY, 4000)
    dataframe_cls = type(spark.range(0))
    physical_plans = []
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        physical_plans.append(get_physical_plan(df))
        return original_write(df)

    def run_plan(name: str) -> list[str]:
        result_df = catalog()[name](spark, fleet_dir)
        physical_plans.append(get_physical_plan(result_df))
        expected = run_sql(get_reference_sql(catalog()[name]), fleet_dir)
        assert expected.num_rows
        assert_same_rows(result_df, expected)
        return physical_plans

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return run_plan


@pytest.mark.parametrize(("limit", "most"), [(0, 5000), (2**16, 550)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, configure, limit, most):
    configure(BROADCAST_BYTES_KEY, limit)
    df = spark.range(5000).selectExpr("id", "xxhash64(id) AS code")
    keys_df = df.filter("id % 10 = 0").selectExpr("code AS digest")
    matched_ids = [
        row.id for row in volume.apply_bloom_filter(df, df.code, keys_df).collect()
    ]
    assert set(matched_ids) >= set(range(0, 5000, 10))
    assert len(matched_ids) == len(set(matched_ids)) <= most
