"""Plans for the account backfill, its individual steps, and roster and dimension checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics import master_data
from meterflow.jobs.backfill import run_backfill
from meterflow.operators import dimensions
from meterflow.plans import sql
from meterflow.plans.defaults import resolve_output_dir
from meterflow.sinks.table import Table
from meterflow.sources.files import ParquetCatalog


def backfill_accounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing contract accounts from the source and return the updated roster."""
    catalog = ParquetCatalog(spark, data_dir, verify=True)
    roster = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/account_roster", schemas.ROSTER
    )
    roster.start_with(catalog.account_roster)
    return run_backfill(roster, catalog.meter_points, catalog.accounts)


BACKFILL_ACCOUNTS_SQL = f"""
    SELECT r.* REPLACE (
        CASE WHEN s.meter_id IN (SELECT meter_id FROM account_roster WHERE contract_account IS NULL)
             THEN source_account ELSE r.contract_account END AS contract_account)
    FROM account_roster r LEFT JOIN {sql.METER_ACCOUNTS} s ON r.meter_id = s.meter_id"""


def update_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync roster with accounts overwritten from the source for matching meters."""
    catalog = ParquetCatalog(spark, data_dir)
    updates_df = dimensions.resolve_meter_account(
        catalog.meter_points, catalog.accounts
    )
    return dimensions.update_accounts(catalog.roster, updates_df)


UPDATE_ACCOUNTS_SQL = f"""
    SELECT r.* REPLACE (
        if(s.meter_id IS NULL, r.contract_account, source_account) AS contract_account)
    FROM roster r LEFT JOIN {sql.METER_ACCOUNTS} s ON r.meter_id = s.meter_id"""


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows with a non-null ``meter_id``."""
    return dimensions.filter_active_roster(ParquetCatalog(spark, data_dir).roster)


ACTIVE_ROSTER_SQL = "SELECT * FROM roster WHERE meter_id IS NOT NULL"


def missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters with a null contract account, which the backfill will look up."""
    return dimensions.find_meters_missing_account(
        ParquetCatalog(spark, data_dir).account_roster
    )


MISSING_ACCOUNTS_SQL = """
    SELECT DISTINCT meter_id FROM account_roster
    WHERE meter_id IS NOT NULL AND contract_account IS NULL"""


def meter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer code for each meter point row."""
    catalog = ParquetCatalog(spark, data_dir)
    return dimensions.get_meter_accounts(catalog.meter_points, catalog.accounts)


METER_ACCOUNTS_SQL = """
    SELECT meter_id, customer_code FROM meter_points LEFT JOIN accounts USING (customer_id)"""


def meter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the plant number for each meter point row."""
    catalog = ParquetCatalog(spark, data_dir)
    return dimensions.get_meter_devices(catalog.meter_points, catalog.devices)


METER_DEVICES_SQL = """
    SELECT meter_id, plant_number FROM meter_points LEFT JOIN devices USING (device_id)"""


def first_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a single contract account for each meter in the source."""
    catalog = ParquetCatalog(spark, data_dir)
    return dimensions.resolve_meter_account(catalog.meter_points, catalog.accounts)


FIRST_ACCOUNT_SQL = f"""
    SELECT meter_id, source_account AS contract_account FROM {sql.METER_ACCOUNTS}"""


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters in either roster whose account or device is missing or ambiguous."""
    catalog = ParquetCatalog(spark, data_dir)
    enrolled_df = catalog.roster.union(catalog.account_roster)
    return master_data.check_dimension_integrity(
        enrolled_df, catalog.meter_points, catalog.accounts, catalog.devices
    )


DIMENSION_INTEGRITY_SQL = """
    WITH facts AS (
        SELECT e.meter_id, count(p.meter_id) > 0 AS known,
               count(DISTINCT customer_code) AS n_accounts,
               count(DISTINCT plant_number) AS n_plants,
               bool_or(EXISTS (SELECT 1 FROM meter_points o WHERE o.device_id = p.device_id
                               AND o.meter_id != p.meter_id)) AS shares
        FROM (SELECT meter_id FROM roster UNION SELECT meter_id FROM account_roster) e
        LEFT JOIN meter_points p ON e.meter_id = p.meter_id
        LEFT JOIN accounts USING (customer_id) LEFT JOIN devices USING (device_id)
        WHERE e.meter_id IS NOT NULL GROUP BY e.meter_id)
    SELECT meter_id, 'unknown_meter' AS problem FROM facts WHERE NOT known
    UNION ALL SELECT meter_id, 'no_account' FROM facts WHERE known AND n_accounts = 0
    UNION ALL SELECT meter_id, 'several_accounts' FROM facts WHERE n_accounts > 1
    UNION ALL SELECT meter_id, 'no_plant_number' FROM facts WHERE known AND n_plants = 0
    UNION ALL SELECT meter_id, 'several_plant_numbers' FROM facts WHERE n_plants > 1
    UNION ALL SELECT meter_id, 'shared_device' FROM facts WHERE shares"""


def compare_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile meter enrollment and contract accounts across both rosters and the source."""
    catalog = ParquetCatalog(spark, data_dir)
    return master_data.compare_rosters(
        catalog.roster, catalog.account_roster, catalog.meter_points, catalog.accounts
    )


COMPARE_ROSTERS_SQL = f"""
    WITH sides AS (
        SELECT *, [sync_account, backfill_account, source_account] AS codes
        FROM (SELECT meter_id, count(*) AS s, min(contract_account) AS sync_account
              FROM roster GROUP BY ALL)
        FULL JOIN (SELECT meter_id, count(*) AS b, min(contract_account) AS backfill_account
                   FROM account_roster GROUP BY ALL) USING (meter_id)
        LEFT JOIN {sql.METER_ACCOUNTS} USING (meter_id))
    SELECT meter_id, coalesce(s, 0) AS n_sync, coalesce(b, 0) AS n_backfill,
           sync_account, backfill_account, source_account,
           CASE WHEN list_count(codes) < 2 THEN 'too_few' WHEN list_unique(codes) = 1 THEN 'same'
                WHEN list_unique([ltrim(trim(code, ' '), '0') FOR code IN codes]) = 1 THEN 'format'
                ELSE 'different' END AS agreement
    FROM sides WHERE meter_id IS NOT NULL"""


def linked_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into connected components by shared customer, account code or device."""
    catalog = ParquetCatalog(spark, data_dir)
    return master_data.group_linked_meters(catalog.meter_points, catalog.accounts)


LINKED_METER_GROUPS_SQL = """
    WITH RECURSIVE uses AS (
        SELECT meter_id,
               unnest(['c' || customer_id, 'd' || device_id, 'a' || customer_code]) AS link
        FROM meter_points LEFT JOIN accounts USING (customer_id)),
    spokes AS (
        SELECT meter_id, min(meter_id) OVER (PARTITION BY link) AS other
        FROM uses WHERE link IS NOT NULL),
    edges AS (SELECT meter_id, other FROM spokes UNION SELECT other, meter_id FROM spokes),
    reach(meter_id, other) AS (
        SELECT meter_id, meter_id FROM meter_points
        UNION SELECT r.meter_id, e.other FROM reach r JOIN edges e ON r.other = e.meter_id)
    SELECT meter_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
