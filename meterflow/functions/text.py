"""Formatting and parsing of quantities, timestamps and meter IDs in operator-facing formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.clock import as_column, floor_interval, run_cutoff
from meterflow.functions.quantities import overflows
from meterflow.schedule import MINUTE_PATTERN
from meterflow.schemas import QUANTITY


def decimal_text(qty: Column | str) -> Column:
    """Format a quantity exactly, trimming fractional zeros (``100``, ``0.5``); ``#`` on overflow."""
    # Unlike cast, try_cast never uses scientific notation, regardless of ANSI mode.
    padded = as_column(qty).cast(QUANTITY).try_cast("string")
    trimmed = F.rtrim(F.rtrim(padded, F.lit("0")), F.lit("."))
    return F.when(overflows(qty), "#").otherwise(trimmed)


def format_timestamp(ts: Column | str, day_first: bool = False) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm``, or ``dd/MM/yyyy HH:mm`` if ``day_first``."""
    iso = F.substring(as_column(ts).cast("string"), 1, 16)
    if not day_first:
        return iso
    date_part = F.concat_ws(
        "/", F.substring(iso, 9, 2), F.substring(iso, 6, 2), F.substring(iso, 1, 4)
    )
    return F.concat(date_part, F.substring(iso, 11, 6))


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH.mm``; null for other formats or invalid times."""
    trimmed = F.trim(text)
    parsed = F.translate(trimmed, ".", ":").try_cast("timestamp_ntz")
    return F.when(trimmed.rlike(rf"\A{MINUTE_PATTERN}\z"), parsed)


def batch_labels(clock: Column | str) -> dict[str, Column]:
    """Return the ``yyyyMMddHHmm`` export folder and file labels for a run started at ``clock``."""
    timestamps = {
        "folder_label": run_cutoff(clock),
        "file_label": floor_interval(clock),
    }
    return {
        name: F.translate(format_timestamp(ts), "-: ", "")
        for name, ts in timestamps.items()
    }


def strip_line(line: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r"))


def parse_meter_id(line: Column | str) -> Column:
    """Parse a meter ID from a line of 1 to 18 ASCII digits; null for any other line."""
    stripped = strip_line(line)
    return F.when(stripped.rlike(r"\A[0-9]{1,18}\z"), stripped.try_cast("bigint"))
