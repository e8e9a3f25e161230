"""Integrity checks for rosters and the relationships between meters, customers and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.operators.dimensions import (
    filter_active_roster,
    select_distinct_meters,
    resolve_meter_account,
    with_accounts,
    with_devices,
)
from meterflow.operators.skew import lookup_join
from meterflow.sinks.scratch import materialize

# Maps each problem to a SQL predicate aggregated over a source meter's account and device links.
_INTEGRITY_CHECKS = {
    "no_account": "count(customer_code) = 0",
    "several_accounts": "min(customer_code) != max(customer_code)",
    "no_plant_number": "count(plant_number) = 0",
    "several_plant_numbers": "min(plant_number) != max(plant_number)",
    "shared_device": "any(shared)",
}


def check_dimension_integrity(
    roster: DataFrame, meter_points: DataFrame, accounts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return one row per enrolled meter and integrity problem (missing or ambiguous codes)."""
    device_sharing = meter_points.groupBy("device_id").agg(
        F.expr("min(meter_id) != max(meter_id) AS shared")
    )
    used_devices = materialize(device_sharing.join(devices, "device_id", "left"))
    checks_sql = ", ".join(
        f"if({predicate}, '{problem}', NULL)"
        for problem, predicate in _INTEGRITY_CHECKS.items()
    )
    meter_problems = (
        with_devices(with_accounts(meter_points, accounts), used_devices)
        .groupBy("meter_id")
        .agg(F.expr(f"array_compact(array({checks_sql})) AS problems"))
    )
    return (
        select_distinct_meters(roster)
        .join(meter_problems, "meter_id", "left")
        .selectExpr(
            "meter_id", "explode(nvl(problems, array('unknown_meter'))) AS problem"
        )
    )


def compare_rosters(
    roster: DataFrame,
    account_roster: DataFrame,
    meter_points: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Report each meter's roster membership and whether rosters and source agree on its account."""
    entries = roster.selectExpr("meter_id", "contract_account", "true AS synced").union(
        account_roster.selectExpr("meter_id", "contract_account", "false")
    )
    per_meter = (
        filter_active_roster(entries)
        .groupBy("meter_id")
        .agg(
            F.expr("count_if(synced) AS n_sync"),
            F.expr("count_if(NOT synced) AS n_backfill"),
            F.expr("min(if(synced, contract_account, NULL)) AS sync_account"),
            F.expr("min(if(synced, NULL, contract_account)) AS backfill_account"),
        )
    )
    source = resolve_meter_account(meter_points, accounts).toDF(
        "meter_id", "source_account"
    )
    codes_sql = "array_compact(array(sync_account, backfill_account, source_account))"
    normalized_codes_sql = (
        f"transform({codes_sql}, code -> trim(LEADING '0' FROM trim(code)))"
    )
    agreement_sql = f"""
        CASE WHEN size({codes_sql}) < 2 THEN 'too_few'
             WHEN size(array_distinct({codes_sql})) = 1 THEN 'same'
             WHEN size(array_distinct({normalized_codes_sql})) = 1 THEN 'format'
             ELSE 'different' END"""
    return per_meter.join(source, "meter_id", "left").withColumn(
        "agreement", F.expr(agreement_sql)
    )


def _build_meter_edges(meter_points: DataFrame, accounts: DataFrame) -> DataFrame:
    """Link each meter to the lowest meter id that shares its customer, device or account code.

    This star topology gives O(n) edges rather than O(n^2) for a customer with n meters.
    """
    join_keys = ["is_customer", "id"]
    links = meter_points.selectExpr(
        "meter_id", "stack(2, true, customer_id, false, device_id) AS (is_customer, id)"
    ).filter("id IS NOT NULL")
    min_meter_by_id = links.groupBy(join_keys).agg(F.min("meter_id").alias("head"))
    id_edges = lookup_join(links, min_meter_by_id, "inner", join_keys)

    customers = min_meter_by_id.filter("is_customer").selectExpr(
        "id AS customer_id", "head AS meter_id"
    )
    customer_codes = customers.join(
        accounts.filter("customer_code IS NOT NULL"), "customer_id"
    )
    min_meter_by_code = customer_codes.groupBy("customer_code").agg(
        F.min("meter_id").alias("head")
    )
    code_edges = lookup_join(
        customer_codes, min_meter_by_code, "inner", ["customer_code"]
    )
    edges = id_edges.select("meter_id", "head").union(
        code_edges.select("meter_id", "head")
    )
    return edges.filter("meter_id != head")


def group_linked_meters(meter_points: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group meters that share a customer, account code or device, directly or transitively."""
    components = connected_components(_build_meter_edges(meter_points, accounts))
    sizes = components.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    members = lookup_join(components, sizes, "inner", ["root"]).select(
        "node", "root", "size"
    )
    grouped = members.union(sizes.select("root", "root", "size")).toDF(
        "meter_id", "root", "size"
    )
    return (
        select_distinct_meters(meter_points)
        .join(grouped, "meter_id", "left")
        .selectExpr(
            "meter_id", "nvl(root, meter_id) AS group_id", "nvl(size, 1) AS group_size"
        )
    )
