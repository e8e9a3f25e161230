"""Estimation of imported energy from an interval's current, voltage and power factor.

The power formula gives the energy up to a scale factor. That factor depends on the available inputs
(a missing phase, an unknown or negative power factor) and on the meter (its transformer ratio and
typical power factor). It is fitted as a median to be robust to spikes and stuck values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import timestamp_ntz_literal
from meterflow.functions.quantities import NOMINAL_VOLTAGE, WATTS_PER_SLOT_KWH
from meterflow.operators.quantiles import exact_percentiles
from meterflow.operators.readings import phase_measures
from meterflow.operators.slots import aggregate_slot_values
from meterflow.sinks.scratch import materialize

ELECTRICAL_MEASURES = ["pf", *phase_measures("i"), *phase_measures("v")]

# With fewer training slots than this for an input pattern, a meter falls back to the fleet factor.
MIN_METER_SLOTS = 4


def implied_kwh() -> str:
    """Return SQL for the energy implied by a slot's non-null ``ELECTRICAL_MEASURES``."""
    fallback_voltages = f"{', '.join(phase_measures('v'))}, {NOMINAL_VOLTAGE}"
    volt_amperes = " + ".join(
        f"nvl(abs({current} * coalesce({voltage}, {fallback_voltages})), 0)"
        for current, voltage in zip(phase_measures("i"), phase_measures("v"))
    )
    return f"({volt_amperes}) * least(abs(pf), 1) / {WATTS_PER_SLOT_KWH}"


def estimate_missing_energy(readings: DataFrame, train_through: datetime) -> DataFrame:
    """Estimate energy for slots with phase A current that lack it or follow ``train_through``."""
    is_training = F.col("kwh_imp").isNotNull() & (
        F.col("slot") <= timestamp_ntz_literal(train_through)
    )
    # Nine input patterns: one to three currents, by positive, non-positive or null power factor.
    input_pattern = "3 * (int(i_b IS NULL) + int(i_c IS NULL)) + nvl(int(pf > 0), 2)"
    slots = materialize(
        aggregate_slot_values(readings, ["kwh_imp", *ELECTRICAL_MEASURES], exact=False)
        .filter("i_a IS NOT NULL")
        .withColumn("training", is_training)
        .selectExpr(
            "meter_id",
            "slot",
            "training",
            f"{input_pattern} AS inputs",
            f"{implied_kwh()} AS implied",
            "kwh_imp AS actual_kwh",
        )
    )

    meter_factors = materialize(
        slots.filter("training AND implied > 0")
        .groupBy("meter_id", "inputs")
        .agg(
            F.count("*").alias("n_slots"),
            F.expr("median(actual_kwh / implied) AS factor"),
        )
    )
    # One row per input pattern, so this is safe to broadcast.
    fleet_factors = exact_percentiles(meter_factors, ["inputs"], "factor", [50]).toDF(
        "inputs", "fleet_factor"
    )
    return (
        slots.filter("NOT training")
        .join(
            meter_factors.filter(F.col("n_slots") >= MIN_METER_SLOTS),
            ["meter_id", "inputs"],
            "left",
        )
        .join(F.broadcast(fleet_factors), "inputs", "left")
        .selectExpr(
            "meter_id",
            "slot",
            "greatest(coalesce(factor, fleet_factor, 1) * implied, 0) AS estimate_kwh",
            "actual_kwh",
        )
    )
