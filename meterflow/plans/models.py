"""Plans for similarity search, clustering, prediction and anomaly detection on the readings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.models import energy_estimate, forecast, inspection, load_shapes, tariffs
from meterflow.plans.defaults import resolve_output_dir
from meterflow.sources.files import ParquetCatalog

FORECAST_DAY = date(2023, 5, 31)
TRAIN_THROUGH = datetime(2023, 6, 1)


def similar_load_shapes(
    spark: SparkSession, data_dir: str, *, n_peers: int = 5
) -> DataFrame:
    """Find each meter's nearest neighbors by daily load shape."""
    return load_shapes.find_similar_load_shapes(
        ParquetCatalog(spark, data_dir).energy_readings, n_peers
    )


def cluster_load_shapes(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster meters by daily load shape and persist each cluster's mean shape."""
    readings_df = ParquetCatalog(spark, data_dir).energy_readings
    path = f"{resolve_output_dir(spark, out_dir)}/cluster_shapes"
    return load_shapes.cluster_load_shapes(readings_df, path, n_clusters).meters


def forecast_next_day(
    spark: SparkSession, data_dir: str, *, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each meter's imported energy for the 96 intervals of ``day`` from prior days."""
    return forecast.forecast_day(ParquetCatalog(spark, data_dir).energy_readings, day)


def estimate_missing_energy(
    spark: SparkSession, data_dir: str, *, train_through: datetime = TRAIN_THROUGH
) -> DataFrame:
    """Impute missing energy with a model trained on current, voltage and power factor."""
    readings_df = ParquetCatalog(spark, data_dir).readings
    return energy_estimate.estimate_missing_energy(readings_df, train_through)


def predict_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tariff class from consumption to fill missing tariffs and flag suspect ones."""
    catalog = ParquetCatalog(spark, data_dir)
    return tariffs.predict_tariff(catalog.energy_readings, catalog.roster)


def rank_unusual_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meters for field inspection by deviation from their peer group, with the reason."""
    catalog = ParquetCatalog(spark, data_dir)
    return inspection.rank_unusual_meters(catalog.readings, catalog.roster)
