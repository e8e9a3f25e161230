"""Pivot long-format readings into one wide row per meter and minute.

A *layout* maps each measure of a wide row to its parent: the measure that must have a reading in
the same minute for this one to be populated. The measure without a parent is the anchor; minutes
with no anchor reading produce no row. A reading counts as present even if its quantity is null.

This is equivalent to a tree of left joins but needs only one aggregation: each input task partially
aggregates its readings into wide rows, and only those are shuffled. When those would not fit in an
input task's memory, individual cells (one measure value each) are shuffled first, then aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.clock import bucket_start
from meterflow.functions.text import decimal_text
from meterflow.operators.readings import (
    MEASURE_SOURCES,
    filter_measures,
    measure_predicate_sql,
    phase_measures,
)
from meterflow.operators.volume import repartition_by_size

Layout = Mapping[str, str | None]

# Each measure's bit in the `present` bitmask, which records the measures seen in a minute.
MEASURE_BITS = {
    measure: 1 << position for position, measure in enumerate(MEASURE_SOURCES)
}

_CELL_COLUMNS = [*schemas.INTERVAL_KEY, "bit", "qty"]

# Estimated task memory per cell, assuming that a wide row has only two or three cells.
_CELL_BYTES = 160


def family(
    head: str, *dependents: str, parent: str | None = None
) -> dict[str, str | None]:
    """Build a layout in which ``dependents`` depend on ``head``, which depends on ``parent``."""
    return {head: parent, **dict.fromkeys(dependents, head)}


ACTIVE_ENERGY = family("kwh_imp", "kwh_exp")
REACTIVE_ENERGY = family("kvarh_imp", "kvarh_exp")
ENERGY_WITH_VOLTAGE = ACTIVE_ENERGY | family(*phase_measures("v"), parent="kwh_imp")
CURRENT_WITH_VOLTAGE = family(*phase_measures("i")) | family(
    *phase_measures("v"), parent="i_a"
)
ANGLE_WITH_REACTIVE = family(*phase_measures("ang")) | family(
    *REACTIVE_ENERGY, parent="ang_a"
)
INTERVAL = (
    CURRENT_WITH_VOLTAGE
    | family("pf", parent="i_a")
    | family(*phase_measures("ang"), parent="i_a")
    | family(*REACTIVE_ENERGY, parent="ang_a")
    | family(*ACTIVE_ENERGY, parent="i_a")
)


def get_ancestors(layout: Layout, measure: str) -> list[str]:
    """Return the measures that ``measure`` depends on, from the anchor down to its parent."""
    parent = layout[measure]
    return [] if parent is None else [*get_ancestors(layout, parent), parent]


def all_present_sql(measures: Iterable[str]) -> str:
    """Return a SQL predicate that checks the ``present`` bitmask for all of ``measures``."""
    mask = sum(MEASURE_BITS[measure] for measure in measures)
    return f"(present & {mask}) = {mask}"


def _prepare_readings(readings: DataFrame, layout: Layout) -> DataFrame:
    """Filter to the measures in ``layout``, truncate ``ts`` to the minute and add ``bit``."""
    when_clauses = " ".join(
        f"WHEN {measure_predicate_sql(measure)} THEN {MEASURE_BITS[measure]}"
        for measure in layout
    )
    derived_cols = {
        "ts": bucket_start("ts", 1),
        "bit": F.expr(f"CASE {when_clauses} END"),
    }
    return filter_measures(readings, layout).withColumns(derived_cols)


def fold_cells(marked: DataFrame, layout: Layout) -> DataFrame:
    """Pivot ``readings_to_cells`` output by meter and minute. Duplicates have no effect."""
    agg_exprs = [
        F.expr(f"max(qty) FILTER (WHERE bit = {MEASURE_BITS[name]}) AS {name}")
        for name in layout
    ]
    return marked.groupBy(schemas.INTERVAL_KEY).agg(
        F.expr("bit_or(bit) AS present"), *agg_exprs
    )


def aggregate_cells(readings: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``present`` bitmask and the maximum of each measure per meter and minute."""
    return fold_cells(_prepare_readings(readings, layout), layout)


def aggregate_pending_cells(readings: DataFrame, layout: Layout) -> DataFrame:
    """Build wide cell rows for a future cutoff, which includes only the start of its minute.

    Readings after the exact start of a minute are timestamped one second past it to keep them
    separate. Each reading stays in its own row, so only rows later passed to ``merge_cells`` are
    shuffled.
    """
    prepared_df = _prepare_readings(
        readings.withColumn("exact_ts", F.col("ts")), layout
    )
    adjusted_ts = F.expr("if(exact_ts > ts, ts + INTERVAL 1 SECOND, ts)")
    measure_exprs = [
        f"if(bit = {MEASURE_BITS[measure]}, qty, NULL) AS {measure}"
        for measure in layout
    ]
    return prepared_df.withColumn("ts", adjusted_ts).selectExpr(
        "meter_id", "ts", "bit AS present", *measure_exprs
    )


def readings_to_cells(readings: DataFrame, layout: Layout) -> DataFrame:
    """Convert each reading to a cell: its meter, minute, measure ``bit`` and ``qty``."""
    return _prepare_readings(readings, layout).select(_CELL_COLUMNS)


def unfold_cells(cells: DataFrame, layout: Layout) -> DataFrame:
    """Unpivot ``fold_cells`` output, so that a stream can merge stored cells with new ones."""
    stack_args = ", ".join(f"{MEASURE_BITS[measure]}, {measure}" for measure in layout)
    unpivoted_df = cells.selectExpr(
        "*", f"stack({len(layout)}, {stack_args}) AS (bit, qty)"
    )
    return unpivoted_df.filter("(present & bit) != 0").select(_CELL_COLUMNS)


def _aggregate_cells_in_bulk(cells: DataFrame, layout: Layout) -> DataFrame:
    return fold_cells(
        repartition_by_size(cells, *schemas.INTERVAL_KEY, bytes_per_row=_CELL_BYTES),
        layout,
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge wide cell rows that share a meter and minute. The merge is idempotent."""
    layout = dict.fromkeys(
        measure for measure in cells.columns if measure in MEASURE_BITS
    )
    return _aggregate_cells_in_bulk(unfold_cells(cells, layout), layout)


def finalize_cells(cells: DataFrame, layout: Layout) -> DataFrame:
    """Keep the minutes that have the anchor, and null out each measure with a missing ancestor."""
    anchors = [measure for measure, parent in layout.items() if parent is None]
    measure_exprs = [
        f"if({all_present_sql(get_ancestors(layout, m))}, {m}, NULL) AS {m}"
        for m in layout
    ]
    return cells.filter(all_present_sql(anchors)).selectExpr(
        *schemas.INTERVAL_KEY, *measure_exprs
    )


def pivot_readings(
    readings: DataFrame, layout: Layout = INTERVAL, *, bulk: bool = False
) -> DataFrame:
    """Pivot readings to ``meter_id``, ``ts`` truncated to the minute, and the ``layout`` measures.

    Set ``bulk`` for a full history, whose wide rows would not fit in the input tasks' memory. The
    single shuffle then moves individual cells into as many partitions as needed before aggregating.
    """
    if bulk:
        return finalize_cells(
            _aggregate_cells_in_bulk(readings_to_cells(readings, layout), layout),
            layout,
        )
    return finalize_cells(aggregate_cells(readings, layout), layout)


def pivot_phases(readings: DataFrame, channel: str) -> DataFrame:
    """Pivot a channel's three phases into columns, for each minute that has a phase A reading."""
    return pivot_readings(readings, family(*phase_measures(channel)))


def project_intervals(
    intervals: DataFrame, as_text: bool = False, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the 18 target columns in schema order, renamed according to ``names``.

    ``as_text`` converts to the reporting database's types: energy and power factor as decimal
    strings, the other measures as doubles.
    """

    def project_column(name: str):
        if not as_text or name not in schemas.MEASURES:
            return name
        value = (
            decimal_text(name)
            if name in schemas.TEXT_MEASURES
            else F.col(name).cast("double")
        )
        return value.alias(name)

    projected_df = intervals.select(*map(project_column, schemas.INTERVALS.names))
    return projected_df.withColumnsRenamed(dict(names or {}))
