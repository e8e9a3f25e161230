"""Energy as a series per meter: ordered, with short gaps closed, or smoothed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import slot_number, slot_start_time
from meterflow.operators.numbering import add_group_row_number
from meterflow.operators.slots import build_import_series
from meterflow.schedule import INTERVALS_PER_HOUR


def order_readings(readings: DataFrame) -> DataFrame:
    """Number each meter's readings of a channel by time, then quantity, sorted for writing."""
    series = ["meter_id", "channel"]
    order = ["ts", F.col("qty").asc_nulls_last()]
    numbered = add_group_row_number(
        readings.select(*series, "ts", "qty"), series, order, "seq"
    )
    return numbered.select(*series, "seq", "ts", "qty")


def _build_indexed_series(readings: DataFrame) -> DataFrame:
    series = build_import_series(readings, exact=False)
    return series.select("meter_id", slot_number("slot").alias("number"), "kwh")


def interpolate_short_gaps(
    readings: DataFrame, max_slots: int = 2 * INTERVALS_PER_HOUR
) -> DataFrame:
    """Imported energy per slot, with gaps of up to ``max_slots`` bridged by a straight line."""
    in_order = Window.partitionBy("meter_id").orderBy("number")
    ahead = {
        "distance": F.lead("number").over(in_order) - F.col("number"),
        "next_kwh": F.lead("kwh").over(in_order),
    }
    steps = f"explode(sequence(0L, if(distance - 1 <= {max_slots}, distance - 1, 0L)))"
    return (
        _build_indexed_series(readings)
        .withColumns(ahead)
        .withColumn("step", F.expr(steps))
        .select(
            "meter_id",
            slot_start_time(F.expr("number + step")).alias("slot"),
            F.expr(
                "if(step = 0, kwh, kwh + (next_kwh - kwh) * step / distance) AS kwh"
            ),
            F.expr("step > 0 AS estimated"),
        )
    )


def smooth_load(readings: DataFrame, weight: float = 0.2) -> DataFrame:
    """Exponential smoothing of each meter's imported energy; a new value counts by ``weight``.

    ``expected_kwh`` is the level before the slot. The recurrence has no built-in form, so tasks
    stream over their sorted rows and carry only the last level from one batch to the next.
    """

    def smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            rows = pd.concat([carried, batch], ignore_index=True)
            by_meter = rows.groupby("meter_id", sort=False)["kwh"]
            rows["smoothed_kwh"] = (
                by_meter.ewm(alpha=weight, adjust=False).mean().droplevel(0)
            )
            rows["expected_kwh"] = rows.groupby("meter_id", sort=False)[
                "smoothed_kwh"
            ].shift()
            last = rows.tail(1)
            carried = last.assign(kwh=last["smoothed_kwh"])[batch.columns]
            yield rows.tail(len(batch))

    schema = "meter_id bigint, number bigint, kwh double, smoothed_kwh double, expected_kwh double"
    return (
        _build_indexed_series(readings)
        .repartition("meter_id")
        .sortWithinPartitions("meter_id", "number")
        .mapInPandas(smooth, schema)
        .withColumn("number", slot_start_time("number"))
        .withColumnRenamed("number", "slot")
    )
