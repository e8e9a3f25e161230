"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert NTZ values through the session time
zone, which shifts timestamps in a daylight-saving gap. These helpers do not depend on that zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.schedule import INTERVAL_MINUTES, INTERVALS_PER_DAY

# Earlier than any reading, so offsets from it are positive and truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal; ``lit`` would attach a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def minutes(count: Column | int) -> Column:
    """Return a duration of ``count`` minutes."""
    return F.lit(count).cast("interval minute")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def slot_number(ts: Column | str, step: int = INTERVAL_MINUTES) -> Column:
    """Return the index of the ``step``-minute slot containing ``ts``; adjacent slots differ by 1."""
    return F.call_function("div", minutes_between(F.expr(_ORIGIN), ts), F.lit(step))


def slot_start_time(slot_index: Column | str, step: int = INTERVAL_MINUTES) -> Column:
    """Return the start timestamp for a slot index; the inverse of ``slot_number``."""
    return F.expr(_ORIGIN) + minutes(as_column(slot_index) * step)


def floor_interval(ts: Column | str, step: int = INTERVAL_MINUTES) -> Column:
    """Round ``ts`` down to a multiple of ``step`` minutes."""
    return slot_start_time(slot_number(ts, step), step)


def ceil_interval(ts: Column | str, step: int = INTERVAL_MINUTES) -> Column:
    """Round ``ts`` up to a multiple of ``step`` minutes."""
    return floor_interval(
        as_column(ts) - F.expr("INTERVAL 1 MICROSECOND"), step
    ) + minutes(step)


def floor_minute(ts: Column | str) -> Column:
    """Truncate ``ts`` to the minute."""
    return floor_interval(ts, 1)


def bucket_start(ts: str, step: int) -> Column:
    """Return a faster equivalent of ``floor_interval`` for the key column of a large table.

    A tumbling window is plain integer arithmetic and several times cheaper, but it drops rows
    with a null timestamp and can appear only once in a projection.
    """
    return F.window(ts, f"{step} minutes")["start"]


def seconds_off_grid(ts: Column | str) -> Column:
    """Return the whole seconds since the quarter-hour boundary at or before ``ts``."""
    return (
        (as_column(ts) - F.expr(_ORIGIN)).cast("bigint") % (60 * INTERVAL_MINUTES)
    ).cast("int")


def run_cutoff(
    clock: Column | str, step: int = INTERVAL_MINUTES, lag: int = INTERVAL_MINUTES
) -> Column:
    """Return the latest timestamp that a run started at ``clock`` may load."""
    return floor_interval(clock, step) - minutes(lag)


def inside_interval(ts: Column | str) -> Column:
    """Shift an interval-ending ``ts`` back one minute, so 00:00 belongs to the previous day."""
    return as_column(ts) - F.expr("INTERVAL 1 MINUTE")


def interval_hour(ts: Column | str) -> Column:
    """Return the start of the hour containing the interval that ends at ``ts``."""
    return floor_interval(inside_interval(ts), 60)


def interval_day(ts: Column | str) -> Column:
    """Return the date of the interval that ends at ``ts``."""
    return inside_interval(ts).cast("date")


def interval_week(ts: Column | str) -> Column:
    """Return the Monday of the week containing the interval that ends at ``ts``."""
    return F.trunc(interval_day(ts), "week")


def interval_month(ts: Column | str) -> Column:
    """Return the first day of the month containing the interval that ends at ``ts``."""
    return F.trunc(interval_day(ts), "month")


def is_weekend(ts: Column | str) -> Column:
    """Return whether the interval that ends at ``ts`` falls on a Saturday or Sunday."""
    return F.weekday(interval_day(ts)) >= 5


def quarter_of_day(slot: Column | str) -> Column:
    """Return the slot's index within its day, from 0 (ends at 00:15) to 95 (ends at midnight)."""
    return ((slot_number(slot) - 1) % INTERVALS_PER_DAY).cast("int")


def month_partition_columns(ts: Column | str = "ts") -> dict[str, Column]:
    """Return the year and month partition columns for a wide row."""
    day = interval_day(ts)
    return {"period_year": F.year(day), "period_month": F.month(day)}


def is_month_end(ts: Column | str) -> Column:
    """Return whether ``ts`` is on the last day of its month, without the interval-ending shift."""
    day = as_column(ts).cast("date")
    return day == F.last_day(day)
