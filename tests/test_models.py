"""Accuracy and data leakage tests for the machine learning plans."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.models import energy_estimate, forecast, inspection, load_shapes, tariffs
from meterflow.plans import models, sql
from meterflow.sources.files import ParquetCatalog
from tests.builders import (
    at,
    make_df,
    reading,
    make_readings_df,
    collect_sorted,
    make_reading_series,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def shapes(sample_dir) -> pd.DataFrame:
    hourly_query = f"""
        SELECT meter_id, hour(slot - INTERVAL 1 MINUTE) AS hour, avg(kwh) AS kwh
        FROM {sql.IMPORT_SERIES} GROUP BY ALL"""
    means = (
        run_sql(hourly_query, sample_dir)
        .to_pandas()
        .pivot(index="meter_id", columns="hour")
        .dropna()
    )
    means = means[means.sum(axis=1) > 0]
    return means.div(means.sum(axis=1), axis=0)


def overwrite_energy_from(readings_df, start_ts: str):
    should_overwrite = (F.col("channel") == "kwh_imp") & (
        F.col("ts") >= timestamp_ntz_literal(at(start_ts))
    )
    return readings_df.withColumn(
        "qty", F.when(should_overwrite, 777).otherwise(F.col("qty"))
    )


def make_daily_readings(spark, profiles: dict[int, list]):
    """Build imported energy readings for each meter, starting at the first slot of the day."""
    meter_series = (
        make_reading_series(meter_id, "00:15", "kwh_imp", kwh)
        for meter_id, kwh in profiles.items()
    )
    return make_readings_df(spark, [row for series in meter_series for row in series])


def make_roster_df(spark, labels: dict[int, str | None]):
    rows = [
        {"meter_id": meter_id, "tariff": tariff} for meter_id, tariff in labels.items()
    ]
    return make_df(spark, schemas.ROSTER, rows)


def test_similar_load_shapes_approximate_exact_nearest_neighbours(
    spark, sample_dir, shapes
):
    peers = models.similar_load_shapes(spark, sample_dir).toPandas()
    peers = peers.sort_values(["meter_id", "distance", "peer_id"])
    assert peers["meter_id"].tolist() == shapes.index.repeat(5).tolist()
    assert peers["place"].tolist() == [1, 2, 3, 4, 5] * len(shapes)
    assert not (
        peers.duplicated(["meter_id", "peer_id"]) | peers.eval("meter_id == peer_id")
    ).any()

    diffs = (
        shapes.loc[peers["meter_id"]].to_numpy()
        - shapes.loc[peers["peer_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        peers["distance"], np.linalg.norm(diffs, axis=1), atol=1e-12
    )
    vectors = shapes.to_numpy()
    exact_distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[
        :, 1:6
    ]
    assert (peers["distance"] <= 1.2 * exact_distances.ravel()).mean() >= 0.9


def test_clusters_explain_most_variance(spark, sample_dir, shapes, tmp_path):
    assignments = models.cluster_load_shapes(
        spark, sample_dir, out_dir=tmp_path
    ).toPandas()
    assignments = assignments.set_index("meter_id").sort_index()
    assert assignments.index.equals(shapes.index) and set(
        assignments["cluster"]
    ) == set(range(5))

    by_cluster = shapes.groupby(assignments["cluster"])
    distances = np.linalg.norm(shapes - by_cluster.transform("mean"), axis=1)
    np.testing.assert_allclose(assignments["distance"], distances, atol=1e-12)
    assert (distances**2).sum() <= 0.4 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    centroids = pd.read_parquet(tmp_path / "cluster_shapes").sort_values("cluster")
    np.testing.assert_allclose(
        np.stack(centroids["mean_shape"]), by_cluster.mean(), atol=1e-12
    )


def test_load_shape_is_scale_invariant_and_requires_all_hours_and_positive_sum(
    spark, tmp_path
):
    daily_kwh = [1 + n // 4 for n in range(96)]
    profiles = {
        1: daily_kwh,
        2: [4 * kwh for kwh in daily_kwh],
        3: daily_kwh[:92],
        4: [0] * 96,
        5: [-1] * 96,
    }
    ignored_readings = [
        reading(1, "00:15:30", "kwh_imp", qty) for qty in (None, 10**11, 1, "0.5")
    ]
    readings_df = make_daily_readings(spark, profiles).union(
        make_readings_df(spark, ignored_readings)
    )
    assert collect_sorted(load_shapes.find_similar_load_shapes(readings_df)) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]
    clustered_df = load_shapes.cluster_load_shapes(
        readings_df, f"{tmp_path}/shapes"
    ).meters
    assert collect_sorted(clustered_df) == [(1, 0, 0.0), (2, 0, 0.0)]


def test_forecast_outperforms_historical_mean_baseline(spark, sample_dir):
    result_df = models.forecast_next_day(spark, sample_dir)
    baseline_query = f"""
        SELECT meter_id, slot, kwh::DOUBLE AS actual_kwh, mean
        FROM (SELECT meter_id, avg(kwh) AS mean,
                     unnest(generate_series(TIMESTAMP '2023-05-31 00:15:00', TIMESTAMP '2023-06-01',
                                            INTERVAL 15 MINUTE)) AS slot
              FROM {sql.IMPORT_SERIES} i WHERE i.slot <= '2023-05-31'
              GROUP BY meter_id HAVING count(*) >= 672)
        LEFT JOIN {sql.IMPORT_SERIES} USING (meter_id, slot)"""
    baseline = run_sql(baseline_query, sample_dir)
    assert_same_rows(result_df.drop("forecast_kwh"), baseline.drop_columns("mean"))

    merged = result_df.toPandas().merge(baseline.drop_columns("actual_kwh").to_pandas())
    assert merged["forecast_kwh"].between(0, np.inf, inclusive="left").all()
    abs_errors = (
        merged[["forecast_kwh", "mean"]].sub(merged["actual_kwh"], axis=0).abs()
    )
    mae_by_meter = abs_errors.groupby(merged["meter_id"]).mean().dropna()
    assert (mae_by_meter["forecast_kwh"] <= 0.7 * mae_by_meter["mean"]).mean() >= 0.5


def test_forecast_has_no_leakage_from_target_day(spark, tiny_dir):
    readings_df = ParquetCatalog(spark, tiny_dir).energy_readings
    target_day = date(2023, 5, 31)
    perturbed_df = forecast.forecast_day(
        overwrite_energy_from(readings_df, "2023-05-31 00:15"), target_day
    )
    original_df = forecast.forecast_day(readings_df, target_day)
    assert_same_rows(perturbed_df.drop("actual_kwh"), original_df.drop("actual_kwh"))


def test_forecast_covers_unseen_slots_and_is_non_negative(spark):
    history = [-5, 2, 4, None, 10**11]
    sunday_df = make_readings_df(
        spark, make_reading_series(1, "2023-05-28 00:15", "kwh_imp", history)
    )
    rows = collect_sorted(
        forecast.forecast_day(sunday_df, date(2023, 5, 31), 3), "slot", "forecast_kwh"
    )
    assert [kwh for _, kwh in rows] == [0, 2, 4] + [2] * 93


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_missing_and_held_out_slots_get_finite_non_negative_estimates(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = models.estimate_missing_energy(spark, data_dir).toArrow()
    expected_query = f"""
        SELECT meter_id, slot, kwh::DOUBLE AS actual_kwh
        FROM {sql.SLOT_VALUES} LEFT JOIN {sql.IMPORT_SERIES} USING (meter_id, slot)
        WHERE channel = 'i' AND phase = 0 AND (slot > '2023-06-01' OR kwh IS NULL)"""
    assert_same_rows(
        result.drop_columns("estimate_kwh"), run_sql(expected_query, data_dir)
    )
    assert result["estimate_kwh"].to_pandas().between(0, np.inf, inclusive="left").all()


def test_estimates_are_accurate_on_held_out_energy_without_leakage(spark, sample_dir):
    readings_df = ParquetCatalog(spark, sample_dir).readings
    result_df = energy_estimate.estimate_missing_energy(readings_df, at("00:00"))
    held_out = result_df.where("actual_kwh > 0").toPandas()
    assert (
        held_out["estimate_kwh"] / held_out["actual_kwh"] - 1
    ).abs().median() <= 0.15

    perturbed_df = overwrite_energy_from(readings_df, "00:15")
    perturbed_result_df = energy_estimate.estimate_missing_energy(
        perturbed_df, at("00:00")
    )
    assert_same_rows(
        perturbed_result_df.drop("actual_kwh"), result_df.drop("actual_kwh")
    )


def test_estimate_uses_per_meter_factor_with_fleet_fallback_for_new_meters(spark):
    rows = [reading(4, "12:00", "i_a", 40)]
    for meter_id, kwh in {1: "4.6", 2: "4.6", 3: "23"}.items():
        rows += make_reading_series(meter_id, "10:00", "i_a", [40] * 6)
        rows += make_reading_series(meter_id, "10:00", "kwh_imp", [kwh] * 5)
    result_df = energy_estimate.estimate_missing_energy(
        make_readings_df(spark, rows), at("12:00")
    )
    estimates = [
        kwh for _, kwh in collect_sorted(result_df, "meter_id", "estimate_kwh")
    ]
    assert estimates == pytest.approx([4.6, 4.6, 23, 4.6])


def test_tariff_prediction_meets_accuracy_threshold(spark, sample_dir):
    result = models.predict_tariff(spark, sample_dir).toArrow()
    expected_query = f"""
        SELECT meter_id, class AS tariff FROM {sql.IMPORT_SERIES} LEFT JOIN {sql.METER_ATTRIBUTES} USING (meter_id)
        GROUP BY ALL HAVING count(*) >= 48"""
    assert_same_rows(
        result.drop_columns("predicted_tariff"), run_sql(expected_query, sample_dir)
    )
    assert result["predicted_tariff"].null_count == 0
    assert result.to_pandas().dropna().eval("tariff == predicted_tariff").mean() >= 0.75


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ({}, [None, None, None]),
        ({1: "day"}, [None, "day", "day"]),
        ({1: "day", 2: "night"}, ["night", "day", "night"]),
    ],
)
def test_tariff_prediction_has_no_label_leakage(spark, labels, predicted):
    profiles = {1: [0] * 48 + [5] * 48, 2: [5] * 48 + [0] * 48, 3: [4] * 48 + [0] * 24}
    result_df = tariffs.predict_tariff(
        make_daily_readings(spark, profiles), make_roster_df(spark, labels)
    )
    assert collect_sorted(result_df, "meter_id", "predicted_tariff") == list(
        zip(profiles, predicted)
    )


def test_faulty_meters_rank_highest_with_correct_reason(spark):
    normal_values = {
        "pf": 1,
        "ang_a": 0,
        "ang_b": 120,
        "ang_c": 240,
        "v_a": 230,
        "v_b": 230,
        "v_c": 230,
    }
    faults = {
        1: {"ang_b": 240, "ang_c": 120},
        2: {"v_b": 212, "v_c": 248},
        3: {"kwh_imp": 0},
    }
    rows = []
    for meter_id in range(1, 21):
        currents = [10 + meter_id / 10 + slot % 3 for slot in range(24)]
        measures = {"kwh_imp": [round(0.1725 * current, 3) for current in currents]}
        measures |= dict.fromkeys(("i_a", "i_b", "i_c"), currents)
        measures |= {
            name: [value] * 24
            for name, value in (normal_values | faults.get(meter_id, {})).items()
        }
        for name, values in measures.items():
            rows += make_reading_series(meter_id, "00:15", name, values)
    roster_df = make_roster_df(spark, dict.fromkeys(range(1, 16), "industrial"))
    ranked_df = inspection.rank_unusual_meters(make_readings_df(spark, rows), roster_df)
    assert collect_sorted(ranked_df.where("place <= 3"), "meter_id", "reason") == [
        (1, "phase_spacing"),
        (2, "voltage_imbalance"),
        (3, "registers_too_little"),
    ]


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_every_meter_gets_unique_rank_by_descending_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ranked = models.rank_unusual_meters(spark, data_dir).toPandas().sort_values("place")
    meter_ids = run_sql(f"SELECT DISTINCT meter_id FROM {sql.READINGS}", data_dir)[
        "meter_id"
    ]
    assert sorted(ranked["meter_id"]) == sorted(meter_ids.to_pylist())
    assert ranked["place"].tolist() == list(range(1, len(ranked) + 1))
    assert (
        np.isfinite(ranked["score"]).all() and ranked["score"].is_monotonic_decreasing
    )
