"""Meter attribute lookups against the rosters and the source dimension tables.

A meter can have multiple roster rows and links. Per-meter lookups deduplicate to the minimum
non-null code in byte order, so joins do not fan out and results do not depend on row order.

Customer and device ids can be skewed, since one customer may own a large share of the meters and
many foreign keys may be null, so joins on those keys use ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.operators.skew import broadcast_if_fits, lookup_join

UNKNOWN = "unknown"


def filter_active_roster(roster: DataFrame) -> DataFrame:
    """Return the roster rows with a non-null ``meter_id``."""
    return roster.filter("meter_id IS NOT NULL")


def select_distinct_meters(df: DataFrame) -> DataFrame:
    """Return the distinct non-null meter ids in ``df``."""
    return filter_active_roster(df).select("meter_id").distinct()


def flag_meters(df: DataFrame, meters: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's meter is in ``meters``."""
    flagged_meters = select_distinct_meters(meters).withColumn(flag_col, F.lit(True))
    return lookup_join(df, flagged_meters, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def get_roster_attribute(roster: DataFrame, column: str) -> DataFrame:
    """Return one value per enrolled meter of a roster column such as ``area`` or ``tariff``."""
    return (
        filter_active_roster(roster)
        .groupBy("meter_id")
        .agg(F.min(column).alias(column))
    )


def with_roster_attribute(df: DataFrame, roster: DataFrame, column: str) -> DataFrame:
    """Add a roster column, defaulting to ``unknown``, to rows at slot grain or coarser."""
    joined = df.join(get_roster_attribute(roster, column), "meter_id", "left")
    return joined.fillna({column: UNKNOWN})


def readings_with_area(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``area`` like ``with_roster_attribute``, but to raw readings, which may be skewed."""
    return lookup_join(readings, get_roster_attribute(roster, "area"), "left").fillna(
        {"area": UNKNOWN}
    )


def with_accounts(meter_points: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join account attributes on ``customer_id``; unmatched rows get nulls."""
    return lookup_join(meter_points, accounts, "left", ["customer_id"])


def with_devices(meter_points: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join device attributes on ``device_id``; unmatched rows get nulls."""
    return lookup_join(meter_points, devices, "left", ["device_id"])


def get_meter_accounts(meter_points: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the meter id and customer code for each meter point."""
    return with_accounts(meter_points, accounts).select("meter_id", "customer_code")


def get_meter_devices(meter_points: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the meter id and plant number for each meter point."""
    return with_devices(meter_points, devices).select("meter_id", "plant_number")


def resolve_meter_account(meter_points: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one ``contract_account``, possibly null, for every meter in the source."""
    meter_accounts = get_meter_accounts(meter_points, accounts)
    return meter_accounts.groupBy("meter_id").agg(
        F.min("customer_code").alias("contract_account")
    )


def resolve_meter_codes(
    meter_points: DataFrame, accounts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return one ``plant_number`` and ``contract_account`` for every meter in the source."""
    return (
        with_devices(with_accounts(meter_points, accounts), devices)
        .groupBy("meter_id")
        .agg(
            F.min("plant_number").alias("plant_number"),
            F.min("customer_code").alias("contract_account"),
        )
    )


def enrich_intervals(wide_intervals: DataFrame, meter_codes: DataFrame) -> DataFrame:
    """Enrich wide rows with the output of ``resolve_meter_codes``. Unmatched meters get null codes.

    The wide rows are not shuffled if the codes are small enough to broadcast. Otherwise a shuffle
    join is safe from skew, since a meter has at most one wide row per minute.
    """
    joined = wide_intervals.join(broadcast_if_fits(meter_codes), "meter_id", "left")
    return joined.selectExpr(*schemas.INTERVALS.names)


def find_meters_missing_account(roster: DataFrame) -> DataFrame:
    """Return meters with a null account on any roster row. An empty string is not missing."""
    return select_distinct_meters(roster.filter("contract_account IS NULL"))


def update_accounts(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the account, even with null, on every roster row of each meter in ``updates``."""
    new_accounts = updates.selectExpr(
        "meter_id", "contract_account AS new_account", "true AS matched"
    )
    account = F.expr("if(matched, new_account, contract_account)")
    joined = lookup_join(roster, new_accounts, "left")
    return joined.withColumn("contract_account", account).select(roster.columns)
