"""Tests for the operators that distribute large and skewed inputs across tasks."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import Schedule, schemas
from meterflow.operators import components, incremental, neighbours, skew
from meterflow.operators.clustering import k_means
from meterflow.operators.dimensions import get_meter_accounts
from meterflow.operators.neighbours import find_nearest_neighbours
from meterflow.operators.numbering import add_group_row_number
from meterflow.operators.quantiles import exact_percentiles
from meterflow.plans import consumption, readings, sync_steps, wide_rows
from tests.builders import (
    QUARTER_HOUR,
    at,
    make_df,
    make_meters_df,
    make_readings_df,
    collect_sorted,
    make_reading_series,
)
from tests.compare import assert_same_rows, get_physical_plan


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids_df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def make_points_df(spark, vectors: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": vectors.tolist()})
    )


@pytest.fixture
def flood(spark) -> DataFrame:
    """Return a skewed DataFrame in which half the rows are duplicates of one meter 0 reading."""
    return spark.range(0, 40_000, 1, 48).selectExpr(
        "id % 2 * (id % 1000) AS meter_id", "1 AS qty"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_fleet, flood, how):
    lookup_df = spark.range(500).selectExpr("id AS meter_id", "string(id) AS code")
    assert_same_rows(
        skew.lookup_join(flood, lookup_df, how), flood.join(lookup_df, "meter_id", how)
    )


def test_salted_join_distributes_duplicate_rows_of_hot_key(spark, large_fleet, flood):
    lookup_df = spark.range(1000).toDF("meter_id")
    assert max_partition_share(flood.join(lookup_df, "meter_id")) > 0.5
    assert max_partition_share(skew.lookup_join(flood, lookup_df, "inner")) < 0.25


def test_salted_join_distributes_null_join_keys(spark, large_fleet, flood):
    null_keys_df = flood.withColumn("meter_id", F.expr("nullif(meter_id, 0)"))
    joined_df = skew.lookup_join(
        null_keys_df, spark.range(1000).toDF("meter_id"), "left"
    )
    assert max_partition_share(joined_df) < 0.25
    assert_same_rows(joined_df, null_keys_df)


def test_broadcast_size_check_includes_string_length(spark, configure):
    configure(skew.BROADCAST_BYTES_KEY, 1000)
    assert skew.fits_broadcast(make_df(spark, schemas.ACCOUNTS, [(1, "7"), (2, None)]))
    assert not skew.fits_broadcast(make_df(spark, schemas.ACCOUNTS, [(1, "7" * 1000)]))


def test_row_numbering_distributes_duplicate_rows_of_hot_key(large_fleet, flood):
    numbered_df = add_group_row_number(flood, ["meter_id"], ["qty"], "seq")
    assert [
        seq for (seq,) in collect_sorted(numbered_df.where("meter_id = 0"), "seq")
    ] == [*range(1, 20_001)]
    assert max_partition_share(numbered_df) < 0.3


def test_lagging_meters_are_fully_loaded_when_windows_cannot_be_broadcast(
    spark, large_fleet
):
    meter_ids, start_ts = range(30), at("04:00")
    readings_df = make_readings_df(
        spark,
        [
            r
            for m in meter_ids
            for r in make_reading_series(m, start_ts, "i_a", range(40))
        ],
    )
    checkpoints_df = make_df(
        spark,
        schemas.CHECKPOINTS,
        [(m, start_ts + m * QUARTER_HOUR) for m in meter_ids],
    )
    roster_df = make_meters_df(spark, *meter_ids)
    windows = incremental.build_extraction_windows(
        roster_df, checkpoints_df, Schedule(at("12:22"))
    )
    expected = [
        (meter_id, n) for meter_id in meter_ids for n in range(meter_id + 1, 33)
    ]
    assert (
        collect_sorted(
            incremental.due_intervals(readings_df, windows), "meter_id", "i_a"
        )
        == expected
    )
    assert (
        collect_sorted(
            incremental.filter_readings_in_window(readings_df, windows),
            "meter_id",
            "qty",
        )
        == expected
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = Random(0)
    groups = {
        1: [rng.randrange(-(10**6), 10**6) for _ in range(5000)],
        2: [0] * 3000 + list(range(50)),
        3: [f"1.{rng.randrange(500):018d}" for _ in range(2000)],
        4: [7],
        5: [2, 1],
    }
    rows = [
        (meter_id, None, qty) for meter_id, group in groups.items() for qty in group
    ]
    df = make_df(spark, schemas.ENERGY_CHANNEL, rng.sample(rows, len(rows)))
    sorted_values = defaultdict(list)
    percentiles = (1, 50, 90, 100)
    for meter_id, qty in collect_sorted(df, "meter_id", "qty"):
        sorted_values[meter_id].append(qty)
    expected = [
        (m, *(v[-(-p * len(v) // 100) - 1] for p in percentiles))
        for m, v in sorted_values.items()
    ]
    assert (
        collect_sorted(
            exact_percentiles(df, ["meter_id"], "qty", percentiles, accuracy)
        )
        == expected
    )


def test_connected_components_converge_quickly_on_long_chains_and_hubs(
    spark, large_fleet, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    nodes = Random(0).sample(range(3000), 3000)
    chain = nodes[:1500]
    hub = nodes[1500:2900]
    pairs = nodes[2900:]
    groups = [chain, hub, *(pairs[n : n + 2] for n in range(0, 100, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub),
        *map(tuple, groups[2:]),
    ]

    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted(components_df) == sorted(expected)
    assert materialize_spy.call_count <= 12


def test_neighbours_are_approximate_across_cells_and_exact_for_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[2000:] = vectors[0]
    result = find_nearest_neighbours(
        make_points_df(spark, vectors), k=5, min_cell_size=16
    ).toPandas()
    result = result.sort_values(["id", "place"])
    assert result["place"].tolist() == [1, 2, 3, 4, 5] * 3000

    exact_distances = np.array(
        [np.sort(np.linalg.norm(vectors - v, axis=1))[1:6] for v in vectors]
    )
    assert (result["distance"] <= 1.2 * exact_distances.ravel()).mean() > 0.98
    assert result["peer"].tail(5).tolist() == [0, 2000, 2001, 2002, 2003]


@pytest.mark.parametrize("n_points", [1, 2, 6])
def test_small_input_returns_all_other_points_as_neighbours(spark, n_points):
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, np.eye(n_points)), k=5
    )
    expected_pairs = [
        (a, b) for a in range(n_points) for b in range(n_points) if a != b
    ]
    assert [
        (a, b) for a, _, b in collect_sorted(neighbours_df, "id", "place", "peer")
    ] == expected_pairs


def test_k_means_assigns_rare_outliers_to_separate_clusters(spark):
    vectors = np.random.default_rng(0).normal(scale=0.01, size=(30_000, 6))
    vectors[::2, 0] += 0.1
    vectors[[7, 15_001, 29_999], [1, 2, 3]] += 12
    clusters = np.array(
        collect_sorted(k_means(make_points_df(spark, vectors), k=5), "id", "cluster")
    )[:, 1]
    assert sorted(np.bincount(clusters)) == [1, 1, 1, 14_997, 15_000]
    cluster_masks = [clusters == cluster for cluster in range(5)]
    within_cluster_variance = sum(
        vectors[mask].var(axis=0).sum() * mask.mean() for mask in cluster_masks
    )
    assert within_cluster_variance < 0.4 * vectors.var(axis=0).sum()


def test_oversized_cell_is_searched_exhaustively_across_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SHARD_SIZE", 40)
    vectors = np.random.default_rng(0).normal(size=(200, 4))
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, vectors), k=3, min_cell_size=200
    )
    expected_peers = [
        np.argsort(np.linalg.norm(vectors - v, axis=1))[1:4] for v in vectors
    ]
    assert [
        peer for *_, peer in collect_sorted(neighbours_df, "id", "place", "peer")
    ] == list(np.ravel(expected_peers))


def test_account_join_distributes_skewed_customer_across_partitions(
    spark, large_fleet, flood
):
    links_df = flood.selectExpr(
        "meter_id AS customer_id", "monotonically_increasing_id() AS meter_id"
    )
    accounts_df = spark.range(1000).selectExpr(
        "id AS customer_id", "string(id) AS customer_code"
    )
    assert max_partition_share(get_meter_accounts(links_df, accounts_df)) < 0.25


def test_wide_rows_use_single_shuffle_after_partial_aggregation(spark, tiny_dir):
    plan = get_physical_plan(wide_rows.energy_with_voltage(spark, tiny_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_max" in plan and "Join" not in plan and "received_at" not in plan


def test_sync_pushes_down_time_range_and_channel_filters(spark, tiny_dir):
    plan = get_physical_plan(sync_steps.project_intervals(spark, tiny_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(ts," in pushed_filters
        and "LessThanOrEqual(ts,2023-06-01T12:00)" in pushed_filters
    )
    assert "In(channel, [ang,i,v])" in pushed_filters and "thd" not in pushed_filters


def test_top_consumers_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(consumption.top_consumers(spark, tiny_dir))
    assert "row_number(), 10, Partial" in plan


def test_coincident_peak_reuses_exchange_for_fleet_peak_and_meter_shares(
    spark, tiny_dir
):
    peaks_df = consumption.coincident_peak(spark, tiny_dir)
    peaks_df.collect()
    assert "ReusedExchange" in get_physical_plan(peaks_df)


def test_point_lookup_uses_filtered_scan_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(readings.lookup_reading(spark, tiny_dir, meter_id=7))
    assert "EqualTo(meter_id,7)" in plan and "EqualTo(ts,2023-06-01T00:00)" in plan
    assert "Exchange" not in plan
