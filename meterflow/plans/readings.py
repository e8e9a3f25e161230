"""Plans that load, filter and look up raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import schemas
from meterflow.analytics import series
from meterflow.jobs import lookup
from meterflow.operators import readings
from meterflow.operators.incremental import filter_readings_in_window
from meterflow.plans import sql
from meterflow.plans.defaults import SCHEDULE, resolve_output_dir
from meterflow.schedule import Schedule
from meterflow.sinks.scratch import store
from meterflow.sources import channels, meter_list
from meterflow.sources.files import ParquetCatalog


def load_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Union the ten channel tables and write one long-format table partitioned by channel."""
    tables = ParquetCatalog(spark, data_dir, verify=True)
    sources = {
        schemas.ENERGY_CHANNELS: tables.energy_readings,
        schemas.PHASE_CHANNELS: tables.phase_readings,
    }
    readings_df = channels.load_readings(sources)
    return store(
        readings_df,
        f"{resolve_output_dir(spark, out_dir)}/readings",
        split_by=("channel",),
    )


LOAD_READINGS_SQL = f"""
    SELECT {sql.READING_COLUMNS} FROM {sql.READINGS}
    WHERE if(phase IS NULL, channel IN {sql.ENERGY_CHANNELS},
             channel IN ('i', 'v', 'ang', 'pf', 'thdi', 'thdv'))"""


def scan_channels_as_text(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract energy and total power factor in each meter's window, with times and values as text."""
    tables = ParquetCatalog(spark, data_dir)
    in_window_df = filter_readings_in_window(tables.readings, tables.windows(schedule))
    return readings.scan_channels_as_text(in_window_df)


SCAN_CHANNELS_AS_TEXT_SQL = f"""
    SELECT meter_id, channel, strftime(ts, '%Y-%m-%d %H:%M') AS datetime_meter,
           {sql.text_of("qty")} AS qty_text
    FROM {sql.due()}
    WHERE if(phase IS NULL, channel IN {sql.ENERGY_CHANNELS}, channel = 'pf' AND phase = 3)"""


def _scan(
    spark: SparkSession, data_dir: str, schedule: Schedule, measure: str
) -> DataFrame:
    tables = ParquetCatalog(spark, data_dir)
    is_energy = measure in schemas.ENERGY_CHANNELS
    source_df = tables.energy_readings if is_energy else tables.phase_readings
    return readings.scan_channel(
        filter_readings_in_window(source_df, tables.windows(schedule)), measure
    )


def _scan_sql(channel: str, phase: str = "IS NULL") -> str:
    return f"""
        SELECT meter_id, ts, {sql.text_of("qty")} AS {channel} FROM {sql.due()}
        WHERE channel = '{channel}' AND phase {phase}"""


def scan_kwh_import(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract imported active energy in each meter's extraction window, as text."""
    return _scan(spark, data_dir, schedule, "kwh_imp")


SCAN_KWH_IMPORT_SQL = _scan_sql("kwh_imp")


def scan_kwh_export(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract exported active energy in each meter's extraction window, as text."""
    return _scan(spark, data_dir, schedule, "kwh_exp")


SCAN_KWH_EXPORT_SQL = _scan_sql("kwh_exp")


def scan_kvarh_import(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract imported reactive energy in each meter's extraction window, as text."""
    return _scan(spark, data_dir, schedule, "kvarh_imp")


SCAN_KVARH_IMPORT_SQL = _scan_sql("kvarh_imp")


def scan_kvarh_export(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract exported reactive energy in each meter's extraction window, as text."""
    return _scan(spark, data_dir, schedule, "kvarh_exp")


SCAN_KVARH_EXPORT_SQL = _scan_sql("kvarh_exp")


def scan_power_factor(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Extract total power factor in each meter's extraction window, as text."""
    return _scan(spark, data_dir, schedule, "pf")


SCAN_POWER_FACTOR_SQL = _scan_sql("pf", phase="= 3")


def filter_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter readings to enrolled meters."""
    tables = ParquetCatalog(spark, data_dir)
    return readings.filter_meters(
        tables.readings.select(schemas.READINGS.names), tables.roster
    )


FILTER_METERS_SQL = f"""
    SELECT {sql.READING_COLUMNS} FROM {sql.READINGS} WHERE meter_id IN {sql.ENROLLED_METERS}"""


def filter_time_range(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = SCHEDULE
) -> DataFrame:
    """Filter readings to the range from the default start to the cutoff, inclusive."""
    readings_df = ParquetCatalog(spark, data_dir).readings.select(
        schemas.READINGS.names
    )
    return readings.filter_time_range(
        readings_df, schedule.default_start, schedule.cutoff
    )


FILTER_TIME_RANGE_SQL = f"""
    SELECT {sql.READING_COLUMNS} FROM {sql.READINGS}
    WHERE ts BETWEEN '2023-05-18' AND {sql.CUTOFF}"""


def filter_phase(
    spark: SparkSession, data_dir: str, *, channel: str = "i", phase: int = 0
) -> DataFrame:
    """Select one phase of one channel. Defaults to phase A current, which every wide row requires."""
    return readings.filter_phase(
        ParquetCatalog(spark, data_dir).phase_readings, channel, phase
    )


FILTER_PHASE_SQL = (
    "SELECT meter_id, ts, qty FROM phase_readings WHERE channel = 'i' AND phase = 0"
)


def order_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each meter's energy series sorted and with sequence numbers, for sequential readers."""
    ordered_df = series.order_readings(ParquetCatalog(spark, data_dir).energy_readings)
    return store(ordered_df, f"{resolve_output_dir(spark, out_dir)}/ordered_readings")


ORDER_READINGS_SQL = """
    SELECT meter_id, channel,
           row_number() OVER (PARTITION BY meter_id, channel ORDER BY ts, qty NULLS LAST) AS seq,
           ts, qty
    FROM energy_readings"""


def lookup_reading(
    spark: SparkSession,
    data_dir: str,
    *,
    meter_id: int | None = None,
    start_date: str = "2023-06-01 00.00",
) -> DataFrame:
    """Look up a meter's imported energy at a timestamp. Defaults to the lowest matching meter ID."""
    energy_df = ParquetCatalog(spark, data_dir).energy_readings
    if meter_id is None:
        meter_id = (
            lookup.imports_at(energy_df, start_date)
            .selectExpr("min(meter_id)")
            .first()[0]
        )
    return lookup.lookup_reading(energy_df, meter_id, start_date)


LOOKUP_READING_SQL = f"""
    SELECT strftime(ts, '%d/%m/%Y %H:%M') AS datetime_meter, {sql.text_of("qty")} AS qtyvalue,
           meter_id AS meterpointid
    FROM energy_readings WHERE channel = 'kwh_imp' AND ts = '2023-06-01'
    QUALIFY meter_id = min(meter_id) OVER ()"""


def lookup_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of point lookups, distinguishing invalid requests from unmatched ones."""
    tables = ParquetCatalog(spark, data_dir)
    return lookup.lookup_readings_batch(tables.lookup_requests, tables.energy_readings)


LOOKUP_READINGS_BATCH_SQL = f"""
    SELECT request_id, q.meter_id,
           CASE WHEN instant IS NULL THEN 'invalid' WHEN count(ts) > 0 THEN 'found'
                ELSE 'not_found' END AS status,
           strftime(instant, '%d/%m/%Y %H:%M') AS datetime_meter,
           {sql.text_of("max(qty)")} AS qtyvalue, count(ts) AS n_matches
    FROM (SELECT *, if(meter_id IS NULL, NULL, {sql.PARSED_START_DATE}) AS instant
          FROM lookup_requests) q
    LEFT JOIN energy_readings r ON r.meter_id = q.meter_id AND ts = instant AND channel = 'kwh_imp'
    GROUP BY request_id, q.meter_id, instant"""


def read_meter_list(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Read a text file of meter IDs, write out malformed lines, and validate the listed meters."""
    tables = ParquetCatalog(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    lines_df = meter_list.round_trip_lines(
        tables.meter_list, f"{output_dir}/meter_list"
    )
    meter_list.write_lines(
        meter_list.rejected_lines(lines_df), f"{output_dir}/rejected_lines"
    )
    return lookup.check_meter_list(lines_df, tables.meter_points, tables.roster)


READ_METER_LIST_SQL = f"""
    SELECT meter_id, count(*) AS n_lines, meter_id IN (SELECT meter_id FROM meter_points) AS known,
           meter_id IN {sql.ENROLLED_METERS} AS enrolled
    FROM {sql.LISTED_IDS} GROUP BY meter_id"""


def extract_listed_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    list_file: str | None = None,
    first: str = "2023-05-31 00.15",
    last: str = "2023-06-01 00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Write all readings in a time range for the meters in ``list_file`` or the meter list table."""
    tables = ParquetCatalog(spark, data_dir)
    lines_df = (
        meter_list.read_lines(spark, list_file) if list_file else tables.meter_list
    )
    extract_df = lookup.extract_listed_meters(tables.readings, lines_df, first, last)
    return store(extract_df, f"{resolve_output_dir(spark, out_dir)}/extract")


EXTRACT_LISTED_METERS_SQL = f"""
    SELECT {sql.READING_COLUMNS} FROM {sql.READINGS}
    WHERE meter_id IN {sql.LISTED_IDS} AND ts BETWEEN '2023-05-31 00:15:00' AND '2023-06-01'"""
