"""Validation predicates and arithmetic for measured quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.clock import as_column
from meterflow.schedule import INTERVALS_PER_HOUR

# The text format for quantities allows at most eleven integer digits.
OVERFLOW_THRESHOLD = 10**11

# Average power in watts that yields one kWh over a single slot.
WATTS_PER_SLOT_KWH = 1000 * INTERVALS_PER_HOUR

# Voltage levels in volts: nominal, 10% of nominal, and nominal minus and plus 10%.
NOMINAL_VOLTAGE = 230
LOST_VOLTAGE = 23
LOW_VOLTAGE = 207
HIGH_VOLTAGE = 253


def is_valid_quantity(qty: Column | str) -> Column:
    """Return whether a quantity's magnitude is below the overflow threshold; null for null input.

    Uses two comparisons because ``abs`` would prevent predicate pushdown.
    """
    value = as_column(qty)
    return (value > -OVERFLOW_THRESHOLD) & (value < OVERFLOW_THRESHOLD)


def overflows(qty: Column | str) -> Column:
    """Return whether a quantity is too large for its text format; false for null input."""
    return is_valid_quantity(qty).eqNullSafe(False)


def is_voltage_breach(voltage: Column | str) -> Column:
    """Return whether a voltage is outside the permitted range."""
    return ~as_column(voltage).between(LOW_VOLTAGE, HIGH_VOLTAGE)


def narrow(qty: Column | str) -> Column:
    """Cast a valid quantity to the smallest decimal precision that fits all valid values.

    At full precision Spark reduces the scale to fit a sum or product. At this precision a few
    additions, or a multiplication by a small integer, stay exact.
    """
    return as_column(qty).cast("decimal(29,18)")


def demand_kw(kwh: Column | str) -> Column:
    """Convert a slot's energy in kWh to average power in kW."""
    return as_column(kwh).cast("double") * INTERVALS_PER_HOUR


def imbalance(phase_a: Column, phase_b: Column, phase_c: Column) -> Column:
    """Return the maximum deviation of three phase values from their mean, relative to that mean.

    The result is null unless all three are non-null and have a positive sum. Multiplying each
    value by three keeps ``narrow`` quantities exact until the final division.
    """
    total = phase_a + phase_b + phase_c
    deviation = F.greatest(
        F.greatest(phase_a, phase_b, phase_c) * 3 - total,
        total - F.least(phase_a, phase_b, phase_c) * 3,
    )
    return F.when(total > 0, deviation.cast("double") / total.cast("double"))
