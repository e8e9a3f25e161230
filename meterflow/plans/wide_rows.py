"""Plans that pivot channels and phases to one row per meter and minute, over the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import dimensions, reshape
from meterflow.plans import sql
from meterflow.sources.files import ParquetCatalog


def pivot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current into one column per phase."""
    return reshape.pivot_phases(ParquetCatalog(spark, data_dir).phase_readings, "i")


PIVOT_CURRENT_SQL = f"SELECT * FROM {sql.join_phases('i')}"


def pivot_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot voltage into one column per phase."""
    return reshape.pivot_phases(ParquetCatalog(spark, data_dir).phase_readings, "v")


PIVOT_VOLTAGE_SQL = f"SELECT * FROM {sql.join_phases('v')}"


def pivot_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the phase angle into one column per phase."""
    return reshape.pivot_phases(ParquetCatalog(spark, data_dir).phase_readings, "ang")


PIVOT_ANGLE_SQL = f"SELECT * FROM {sql.join_phases('ang')}"


def pivot_thd_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the total harmonic distortion (THD) of current into one column per phase."""
    return reshape.pivot_phases(ParquetCatalog(spark, data_dir).phase_readings, "thdi")


PIVOT_THD_CURRENT_SQL = f"SELECT * FROM {sql.join_phases('thdi')}"


def pivot_thd_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the total harmonic distortion (THD) of voltage into one column per phase."""
    return reshape.pivot_phases(ParquetCatalog(spark, data_dir).phase_readings, "thdv")


PIVOT_THD_VOLTAGE_SQL = f"SELECT * FROM {sql.join_phases('thdv')}"


def pair_active_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot active energy into import and export columns."""
    return reshape.pivot_readings(
        ParquetCatalog(spark, data_dir).energy_readings, reshape.ACTIVE_ENERGY
    )


PAIR_ACTIVE_ENERGY_SQL = f"SELECT * FROM {sql.join_import_export('kwh')}"


def pair_reactive_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot reactive energy into import and export columns."""
    return reshape.pivot_readings(
        ParquetCatalog(spark, data_dir).energy_readings, reshape.REACTIVE_ENERGY
    )


PAIR_REACTIVE_ENERGY_SQL = f"SELECT * FROM {sql.join_import_export('kvarh')}"


def energy_with_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add exported energy and per-phase voltage columns to every minute with imported energy."""
    return reshape.pivot_readings(
        ParquetCatalog(spark, data_dir).readings, reshape.ENERGY_WITH_VOLTAGE
    )


ENERGY_WITH_VOLTAGE_SQL = f"""
    SELECT * FROM {sql.left_join_all(sql.join_import_export("kwh"), sql.join_phases("v"))}"""


def current_with_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-phase voltage columns to the pivoted current readings."""
    return reshape.pivot_readings(
        ParquetCatalog(spark, data_dir).phase_readings, reshape.CURRENT_WITH_VOLTAGE
    )


CURRENT_WITH_VOLTAGE_SQL = f"""
    SELECT * FROM {sql.left_join_all(sql.join_phases("i"), sql.join_phases("v"))}"""


def angle_with_reactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add reactive energy columns to the pivoted phase angles."""
    return reshape.pivot_readings(
        ParquetCatalog(spark, data_dir).readings, reshape.ANGLE_WITH_REACTIVE
    )


ANGLE_WITH_REACTIVE_SQL = f"""
    SELECT * FROM {sql.left_join_all(sql.join_phases("ang"), sql.join_import_export("kvarh"))}"""


def enrich_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 14 measures enriched with plant number and account, without writing them."""
    tables = ParquetCatalog(spark, data_dir)
    return dimensions.enrich_intervals(
        reshape.pivot_readings(tables.readings, bulk=True), tables.codes
    )


ENRICH_INTERVALS_SQL = f"SELECT * FROM {sql.wide_rows()}"
