"""Power factor, phase balance, voltage, interruptions and harmonics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import quantities
from meterflow.functions.clock import (
    interval_day,
    interval_month,
    interval_week,
    slot_number,
)
from meterflow.operators.dimensions import with_roster_attribute
from meterflow.operators.quantiles import percentile_rank_sql
from meterflow.operators.readings import phase_measures
from meterflow.operators.slots import (
    group_consecutive_runs,
    build_phase_series,
    aggregate_slot_values,
)
from meterflow.schedule import INTERVAL_MINUTES

# Permitted total harmonic distortion, in percent.
HARMONIC_LIMITS = {"thdv": 5, "thdi": 20}


def _day_column() -> Column:
    return interval_day("slot").alias("day")


def compute_daily_power_factor(readings: DataFrame) -> DataFrame:
    """Compute each meter's daily power factor from slots with both active and reactive import."""
    return (
        aggregate_slot_values(readings, ["kwh_imp", "kvarh_imp"])
        .dropna()
        .groupBy("meter_id", _day_column())
        .agg(
            F.count("*").alias("n_slots"),
            F.sum("kwh_imp").alias("kwh"),
            F.sum("kvarh_imp").alias("kvarh"),
        )
        .withColumn(
            "power_factor", F.expr("try_divide(double(kwh), hypot(kwh, kvarh))")
        )
    )


def compute_phase_imbalance(readings: DataFrame) -> DataFrame:
    """Compute the mean and maximum ``imbalance`` of current and voltage per meter and day."""
    imbalances = [
        quantities.imbalance(*map(quantities.narrow, phase_measures(channel))).alias(
            channel
        )
        for channel in ("i", "v")
    ]
    return (
        aggregate_slot_values(readings, [*phase_measures("i"), *phase_measures("v")])
        .select("meter_id", _day_column(), *imbalances)
        .selectExpr(
            "meter_id", "day", "stack(2, 'i', i, 'v', v) AS (channel, imbalance)"
        )
        .filter("imbalance IS NOT NULL")
        .groupBy("meter_id", "channel", "day")
        .agg(
            F.count("*").alias("n_slots"),
            F.avg("imbalance").alias("mean_imbalance"),
            F.max("imbalance").alias("max_imbalance"),
        )
    )


def find_voltage_excursions(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive slots with ``lost``, ``low`` or ``high`` voltage per meter phase."""
    kind = (
        F.when(F.col("qty") < quantities.LOST_VOLTAGE, "lost")
        .when(F.col("qty") < quantities.LOW_VOLTAGE, "low")
        .otherwise("high")
    )
    breaches = build_phase_series(readings, ["v"]).filter(
        quantities.is_voltage_breach("qty")
    )
    runs = group_consecutive_runs(
        breaches.withColumn("kind", kind), ["meter_id", "phase", "kind"]
    )
    return runs.agg(
        F.min("slot").alias("start_slot"),
        F.max("slot").alias("end_slot"),
        F.count("*").alias("n_slots"),
        F.min("qty").alias("min_v"),
        F.max("qty").alias("max_v"),
    ).select(
        "meter_id",
        "phase",
        "start_slot",
        "end_slot",
        "kind",
        "n_slots",
        "min_v",
        "max_v",
    )


def compute_supply_reliability(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute outage frequency and duration per area and month for meters that report voltage.

    A meter is off in a slot if voltage is lost on every phase it reports. An interruption is a run
    of consecutive off slots, counted in the month it starts. ``saifi`` and ``saidi_minutes`` are
    the standard reliability indices: interruptions and outage minutes per meter.
    """
    meter_window = Window.partitionBy("meter_id").orderBy("slot")
    off_slot = F.when(
        F.greatest(*phase_measures("v")) < quantities.LOST_VOLTAGE, slot_number("slot")
    )
    continues_outage = (
        F.lag("off_slot").over(meter_window).eqNullSafe(F.col("off_slot") - 1)
    )
    meter_outages = (
        aggregate_slot_values(readings, phase_measures("v"))
        .select("meter_id", "slot", off_slot.alias("off_slot"))
        .withColumn("starts", F.col("off_slot").isNotNull() & ~continues_outage)
        .groupBy("meter_id", interval_month("slot").alias("month"))
        .agg(F.count_if("starts").alias("n_starts"), F.count("off_slot").alias("n_off"))
    )
    indices = {
        "saifi": "n_interruptions / n_meters",
        "saidi_minutes": "minutes_off / n_meters",
    }
    return (
        with_roster_attribute(meter_outages, roster, "area")
        .groupBy("area", "month")
        .agg(
            F.count("*").alias("n_meters"),
            F.expr("count_if(n_off > 0) AS n_affected"),
            F.sum("n_starts").alias("n_interruptions"),
            (F.sum("n_off") * INTERVAL_MINUTES).alias("minutes_off"),
        )
        .withColumns({name: F.expr(ratio) for name, ratio in indices.items()})
    )


def check_harmonic_compliance(readings: DataFrame) -> DataFrame:
    """Check each phase's weekly 95th percentile harmonic distortion against ``HARMONIC_LIMITS``."""
    when_clauses = " ".join(
        f"WHEN '{channel}' THEN {limit}" for channel, limit in HARMONIC_LIMITS.items()
    )
    limit_sql = f"CASE channel {when_clauses} END"
    # A week has 672 slots, which bounds the size of the collected list.
    p95_sql = f"element_at(sort_array(collect_list(qty)), int({percentile_rank_sql(95, 'count(*)')}))"
    return (
        build_phase_series(readings, list(HARMONIC_LIMITS))
        .groupBy(
            "meter_id", "channel", "phase", interval_week("slot").alias("week_start")
        )
        .agg(
            F.count("*").alias("n_slots"),
            F.expr(f"count_if(qty > {limit_sql}) AS n_over"),
            F.expr(f"{p95_sql} AS p95"),
        )
        .withColumn("compliant", F.expr(f"p95 <= {limit_sql}"))
    )


def compute_energy_power_mismatch(readings: DataFrame) -> DataFrame:
    """Compare each meter's daily energy with that implied by voltage, current and power factor.

    A ``ratio`` well below 1 suggests that a three-phase meter is under-registering.
    """
    apparent_power_sql = " + ".join(
        f"double({v}) * double({i})"
        for v, i in zip(phase_measures("v"), phase_measures("i"))
    )
    return (
        aggregate_slot_values(
            readings, ["kwh_imp", "pf", *phase_measures("i"), *phase_measures("v")]
        )
        .dropna()
        .filter("pf > 0")
        .groupBy("meter_id", _day_column())
        .agg(
            F.count("*").alias("n_slots"),
            F.sum("kwh_imp").cast("double").alias("metered_kwh"),
            F.expr(
                f"sum(({apparent_power_sql}) * double(pf) / {quantities.WATTS_PER_SLOT_KWH}) AS implied_kwh"
            ),
        )
        .withColumn(
            "ratio", F.expr("if(implied_kwh > 0, metered_kwh / implied_kwh, NULL)")
        )
    )
