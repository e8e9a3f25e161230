"""Plans that apply the timestamp and text column functions row by row to show their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import clock, text
from meterflow.plans import sql
from meterflow.sinks.database_target import MONTHS, TargetTables
from meterflow.sources.files import ParquetCatalog

_ARRIVAL_TICK = "time_bucket(INTERVAL 15 MINUTE, received_at)"


def _read_energy_readings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    readings_df = ParquetCatalog(spark, data_dir).energy_readings
    return readings_df.select("meter_id", "channel", "ts", *extra_columns)


def _read_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetCatalog(spark, data_dir).stored_intervals.select("meter_id", "ts")


def floor_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each energy reading's timestamp to the minute and to the 15-minute interval."""
    truncated_columns = {
        "minute": clock.floor_minute("ts"),
        "slot": clock.floor_interval("ts"),
    }
    return _read_energy_readings(spark, data_dir).withColumns(truncated_columns)


FLOOR_INTERVAL_SQL = f"""
    SELECT meter_id, channel, ts, {sql.MINUTE} AS minute, {sql.SLOT} AS slot FROM energy_readings"""


def run_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run cutoff in effect when each energy reading was received."""
    readings_df = _read_energy_readings(spark, data_dir, "received_at")
    return readings_df.withColumn("cutoff", clock.run_cutoff("received_at"))


RUN_CUTOFF_SQL = f"""
    SELECT meter_id, channel, ts, received_at, {_ARRIVAL_TICK} - INTERVAL 15 MINUTE AS cutoff
    FROM energy_readings"""


def batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the export batch's folder and file labels as of each energy reading's arrival time."""
    return _read_energy_readings(spark, data_dir, "received_at").withColumns(
        text.batch_labels("received_at")
    )


BATCH_LABELS_SQL = f"""
    SELECT meter_id, channel, ts, received_at,
           strftime({_ARRIVAL_TICK} - INTERVAL 15 MINUTE, '%Y%m%d%H%M') AS folder_label,
           strftime({_ARRIVAL_TICK}, '%Y%m%d%H%M') AS file_label
    FROM energy_readings"""


def decimal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each energy quantity as a plain decimal string without losing precision."""
    return _read_energy_readings(spark, data_dir, "qty").withColumn(
        "qty_text", text.decimal_text("qty")
    )


DECIMAL_TEXT_SQL = f"""
    SELECT meter_id, channel, ts, qty, {sql.text_of("qty")} AS qty_text FROM energy_readings"""


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each energy reading's timestamp to the minute, both year-first and day-first."""
    formatted_columns = {
        "year_first": text.format_timestamp("ts"),
        "day_first": text.format_timestamp("ts", day_first=True),
    }
    return _read_energy_readings(spark, data_dir).withColumns(formatted_columns)


FORMAT_TIMESTAMP_SQL = """
    SELECT meter_id, channel, ts, strftime(ts, '%Y-%m-%d %H:%M') AS year_first,
           strftime(ts, '%d/%m/%Y %H:%M') AS day_first
    FROM energy_readings"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lookup request's ``start_date`` as a timestamp; malformed dates become null."""
    requests_df = ParquetCatalog(spark, data_dir).lookup_requests
    return requests_df.drop("meter_id").withColumn(
        "ts", text.parse_timestamp("start_date")
    )


PARSE_TIMESTAMP_SQL = f"""
    SELECT request_id, start_date, {sql.PARSED_START_DATE} AS ts FROM lookup_requests"""


def route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each stored row's year and month partition columns and its monthly table name."""
    table_names = F.lit([TargetTables().month(month).name for month in MONTHS])
    routed_df = _read_stored_keys(spark, data_dir).withColumns(
        clock.month_partition_columns("ts")
    )
    return routed_df.withColumn(
        "table_name", F.element_at(table_names, F.col("period_month"))
    )


ROUTE_MONTH_SQL = f"""
    SELECT meter_id, ts, {sql.PERIOD}, 'intervals_' || period_month AS table_name
    FROM stored_intervals"""


def is_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stored rows whose timestamp falls on the last day of a month."""
    return _read_stored_keys(spark, data_dir).withColumn(
        "is_month_end", clock.is_month_end("ts")
    )


IS_MONTH_END_SQL = """
    SELECT meter_id, ts, day(ts + INTERVAL 1 DAY) = 1 AS is_month_end FROM stored_intervals"""
