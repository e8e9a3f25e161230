"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.skew import lookup_join
from meterflow.sinks.scratch import materialize

SKETCH_ACCURACY = 10_000


def percentile_rank_sql(percent: int | str, count: str) -> str:
    """Return SQL for the rank ``ceil(percent * count / 100)``, using only integer arithmetic."""
    return f"(({percent}) * {count} + 99) DIV 100"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact percentiles per group of non-null ``keys``, as ``p<percent>`` columns.

    Each percentile is the value at the rank given by ``percentile_rank_sql``. The first pass builds
    a quantile sketch per group, whose error guarantee gives lower and upper bounds on that value.
    The second counts the values below the lower bound and keeps the distinct values within the
    bounds. Only those, at most about ``6 / accuracy`` of a group, are sorted in one task.
    ``df`` is scanned twice and must have no nulls in ``value_col``.
    """
    margin = 2 / accuracy
    probabilities = [
        min(1, max(0, p / 100 + sign * margin)) for p in percents for sign in (-1, 1)
    ]
    approx_value = F.col(value_col).cast("double")
    bound_cols = [
        f"{bound}_{percent}" for percent in percents for bound in ("low", "high")
    ]
    bounds_df = materialize(
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(approx_value, probabilities, accuracy).alias("edges"),
        )
        .selectExpr(
            *keys, "n", *(f"edges[{i}] AS {name}" for i, name in enumerate(bound_cols))
        )
    )

    stack_args = ", ".join(
        f"{percent}, low_{percent}, high_{percent}" for percent in percents
    )
    value_counts_df = (
        lookup_join(
            df.select(*keys, value_col, approx_value.alias("rough")),
            bounds_df,
            "inner",
            keys,
        )
        .selectExpr(
            "*", f"stack({len(percents)}, {stack_args}) AS (percent, low, high)"
        )
        .filter("rough <= high")
        .groupBy(
            *keys,
            "n",
            "percent",
            F.expr(f"if(rough >= low, {value_col}, NULL)").alias("inside"),
        )
        .count()
    )
    # Values below the lower bound are counted under null, which sorts first.
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy("inside")
    )
    return (
        value_counts_df.withColumn("reached", cumulative_count)
        .filter(f"reached >= {percentile_rank_sql('percent', 'n')}")
        .groupBy(*keys)
        .agg(
            *(F.expr(f"min(if(percent = {p}, inside, NULL)) AS p{p}") for p in percents)
        )
    )
