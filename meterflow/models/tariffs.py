"""Prediction of a meter's tariff class from its consumption.

The classifier is Gaussian naive Bayes. Its sufficient statistics are a count, a sum and a sum of
squares per tariff and feature, so a meter can be excluded by subtraction. This gives leave-one-out
predictions at the cost of a single fit, and keeps a wrong label from leaking into its prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import quarter_of_day
from meterflow.operators.dimensions import get_roster_attribute
from meterflow.operators.skew import lookup_join
from meterflow.operators.slots import build_import_series
from meterflow.schedule import INTERVALS_PER_DAY
from meterflow.sinks.scratch import materialize

MIN_SLOTS = 48
N_BANDS = 12

# Pseudo-count of meters that shrinks each tariff's statistics towards the fleet-wide moments.
PRIOR_WEIGHT = 1.0
MIN_VARIANCE = 1e-6


def compute_consumption_features(
    readings: DataFrame, min_slots: int = MIN_SLOTS
) -> DataFrame:
    """Compute ``features`` per meter: relative load in each time-of-day band, then overall level.

    A band without readings is null and is ignored when classifying the meter.
    """
    band = F.floor(quarter_of_day("slot") / (INTERVALS_PER_DAY // N_BANDS)).alias(
        "band"
    )
    band_loads = [
        f"max(if(band = {band_idx}, kwh, NULL))" for band_idx in range(N_BANDS)
    ]
    features = [
        *(f"sqrt(try_divide({load}, avg(kwh)))" for load in band_loads),
        "ln(avg(kwh))",
    ]
    return (
        build_import_series(readings, exact=False)
        .repartition("meter_id")
        .groupBy("meter_id", band)
        .agg(F.count("*").alias("n"), F.expr("median(abs(kwh)) AS kwh"))
        .groupBy("meter_id")
        .agg(F.sum("n").alias("n"), F.expr(f"array({', '.join(features)}) AS features"))
        .filter(F.col("n") >= min_slots)
        .drop("n")
    )


def _compute_class_stats(feature_values: DataFrame) -> DataFrame:
    """Compute sufficient statistics per ``label`` and feature, with the fleet-wide moments."""
    class_stats = feature_values.groupBy(F.col("tariff").alias("label"), "feature").agg(
        F.count("*").alias("n_meters"),
        F.count("x").alias("n"),
        F.expr("nvl(sum(x), 0) AS total"),
        F.expr("nvl(sum(x * x), 0) AS squares"),
    )
    feature_window = Window.partitionBy("feature")
    n_fleet = F.sum("n").over(feature_window)
    moments = {
        "fleet_mean": F.try_divide(F.sum("total").over(feature_window), n_fleet),
        "fleet_square": F.try_divide(F.sum("squares").over(feature_window), n_fleet),
    }
    return class_stats.withColumns(moments).filter("label IS NOT NULL")


def predict_tariff(
    readings: DataFrame, roster: DataFrame, min_slots: int = MIN_SLOTS
) -> DataFrame:
    """Return each meter's roster ``tariff`` and its leave-one-out ``predicted_tariff``."""
    labels = get_roster_attribute(roster, "tariff")
    meters = materialize(
        compute_consumption_features(readings, min_slots).join(
            labels, "meter_id", "left"
        )
    )
    feature_values = meters.selectExpr(
        "meter_id", "tariff", "posexplode(features) AS (feature, x)"
    )

    smoothed_count = f"(n - own + {PRIOR_WEIGHT})"
    mean = f"(total - own * x + {PRIOR_WEIGHT} * fleet_mean) / {smoothed_count}"
    mean_square = (
        f"(squares - own * x * x + {PRIOR_WEIGHT} * fleet_square) / {smoothed_count}"
    )
    neg_log_likelihood = "nvl(sum(pow(x - mean, 2) / variance + ln(variance)), 0) / 2"
    predictions = (
        lookup_join(
            feature_values,
            materialize(_compute_class_stats(feature_values)),
            "inner",
            ["feature"],
        )
        .withColumn("own", F.expr("int(tariff <=> label)"))
        .filter("n_meters > own")
        .withColumn("mean", F.expr(mean))
        .withColumn(
            "variance", F.expr(f"greatest({mean_square} - mean * mean, {MIN_VARIANCE})")
        )
        .groupBy("meter_id", "label")
        .agg(F.expr(f"{neg_log_likelihood} - ln(max(n_meters - own)) AS cost"))
        .groupBy("meter_id")
        .agg(F.expr("min(struct(cost, label)).label AS predicted_tariff"))
    )
    return meters.select("meter_id", "tariff").join(predictions, "meter_id", "left")
