"""Ranking of meters for field inspection by anomaly score relative to their peer group."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import inside_interval
from meterflow.functions.quantities import imbalance, is_voltage_breach
from meterflow.models.energy_estimate import ELECTRICAL_MEASURES, implied_kwh
from meterflow.operators.dimensions import UNKNOWN, with_roster_attribute
from meterflow.operators.numbering import add_group_row_number
from meterflow.operators.readings import phase_measures
from meterflow.operators.skew import lookup_join
from meterflow.operators.slots import aggregate_slot_values
from meterflow.sinks.scratch import materialize


class FeatureSpec(NamedTuple):
    """A SQL aggregate over a meter's slots, and a lower bound on its spread in a peer group."""

    aggregate: str
    min_spread: float


FEATURE_SPECS = {
    "registers_too_little": FeatureSpec(
        "avg(if(implied > 0, int(kwh < 0.7 * implied), NULL))", 0.03
    ),
    "registers_too_much": FeatureSpec(
        "avg(if(implied > 0, int(kwh > 1.3 * implied), NULL))", 0.03
    ),
    "frozen_energy": FeatureSpec("avg(int(kwh = kwh_before AND kwh != 0))", 0.03),
    "negative_values": FeatureSpec("avg(int(least(kwh, i_a, i_b, i_c) < 0))", 0.01),
    "energy_spikes": FeatureSpec("ln(try_divide(max(kwh), percentile(kwh, 0.9)))", 0.3),
    "night_load": FeatureSpec(
        "try_divide(median(if(hour < 6, kwh, NULL)), percentile(kwh, 0.9))", 0.1
    ),
    "current_imbalance": FeatureSpec("median(i_imbalance)", 0.03),
    "voltage_imbalance": FeatureSpec("median(v_imbalance)", 0.005),
    "voltage_level": FeatureSpec("median(v_a)", 2.0),
    "voltage_breaches": FeatureSpec("avg(int(breach))", 0.02),
    "phase_angle": FeatureSpec("median(ang_a)", 3.0),
    "phase_spacing": FeatureSpec("median(spacing_error)", 3.0),
}

# A tariff with fewer meters than this is an unreliable baseline, so fleet statistics are used.
MIN_PEERS = 10

# A feature contributes little to the score until its robust z-score approaches this value.
Z_SCORE_THRESHOLD = 3

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_meter_features(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURE_SPECS`` per meter. A feature is null if its input channels are missing."""
    # Phases B and C should be offset from A by 120 and 240 degrees.
    angle_deviations = ("ang_b - ang_a - 120", "ang_c - ang_a - 240")
    spacing_errors = [
        f"abs(pmod({deviation} + 180, 360) - 180)" for deviation in angle_deviations
    ]
    # Energy can be validated only while the meter draws power, on one phase or on all three.
    is_comparable = (
        "i_a IS NOT NULL AND (i_b IS NULL) = (i_c IS NULL) AND nvl(pf > 0, true)"
    )
    min_voltage, max_voltage = (
        func(*phase_measures("v")) for func in (F.least, F.greatest)
    )
    slot_cols = {
        "kwh": F.col("kwh_imp"),
        "kwh_before": F.lag("kwh_imp").over(
            Window.partitionBy("meter_id").orderBy("slot")
        ),
        "implied": F.expr(f"if({is_comparable}, {implied_kwh()}, NULL)"),
        "hour": F.hour(inside_interval("slot")),
        "i_imbalance": imbalance(*map(F.col, phase_measures("i"))),
        "v_imbalance": imbalance(*map(F.col, phase_measures("v"))),
        "breach": is_voltage_breach(min_voltage) | is_voltage_breach(max_voltage),
        "spacing_error": F.expr(f"greatest({', '.join(spacing_errors)})"),
    }
    return (
        aggregate_slot_values(
            readings,
            ["kwh_imp", *ELECTRICAL_MEASURES, *phase_measures("ang")],
            exact=False,
        )
        .withColumns(slot_cols)
        .groupBy("meter_id")
        .agg(
            *(
                F.expr(f"double({spec.aggregate}) AS {name}")
                for name, spec in FEATURE_SPECS.items()
            )
        )
    )


def _compute_peer_stats(feature_values: DataFrame) -> DataFrame:
    """Compute the median (``typical``) and IQR-based ``spread`` per tariff and feature."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    # One row per feature, so this is safe to broadcast.
    fleet_stats = feature_values.groupBy("trait").agg(quartiles.alias("of_fleet"))
    tariff_stats = feature_values.groupBy("tariff", "trait").agg(
        quartiles.alias("own"), F.count("value").alias("n")
    )
    min_spread_cases = " ".join(
        f"WHEN '{name}' THEN {spec.min_spread}D" for name, spec in FEATURE_SPECS.items()
    )
    return (
        tariff_stats.join(F.broadcast(fleet_stats), "trait")
        .withColumn(
            "q",
            F.expr(f"if(n >= {MIN_PEERS} AND tariff != '{UNKNOWN}', own, of_fleet)"),
        )
        .selectExpr(
            "tariff",
            "trait",
            "q[1] AS typical",
            f"greatest((q[2] - q[0]) / {_NORMAL_IQR}, CASE trait {min_spread_cases} END) AS spread",
        )
    )


def rank_unusual_meters(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank every meter with usable readings by anomaly score, with the highest at ``place`` 1.

    Each feature is converted to a robust z-score against the meters on the same tariff. ``score``
    sums these on a logarithmic scale, so several moderate outliers outweigh a single extreme one.
    ``reason`` is the most anomalous feature, with its ``value`` and peer median (``typical``).
    """
    features = with_roster_attribute(compute_meter_features(readings), roster, "tariff")
    feature_values = materialize(
        features.unpivot(["meter_id", "tariff"], list(FEATURE_SPECS), "trait", "value")
    )
    top_anomaly = "max(if(distance IS NULL, NULL, struct(distance, trait AS reason, value, typical)))"
    scored = materialize(
        lookup_join(
            feature_values,
            materialize(_compute_peer_stats(feature_values)),
            "inner",
            ["tariff", "trait"],
        )
        .withColumn("distance", F.expr("abs(value - typical) / spread"))
        .groupBy("meter_id", "tariff")
        .agg(
            F.expr(
                f"nvl(sum(log1p(pow(distance / {Z_SCORE_THRESHOLD}, 2))), 0) AS score"
            ),
            F.count("distance").alias("n_traits"),
            F.expr(f"{top_anomaly} AS oddest"),
        )
    )
    single_group = scored.withColumn("fleet", F.lit(0))
    return add_group_row_number(
        single_group, ["fleet"], [F.desc("score"), "meter_id"], "place"
    ).selectExpr(
        "place", "meter_id", "tariff", "score", "n_traits", "oddest.* EXCEPT (distance)"
    )
