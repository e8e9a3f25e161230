"""Impact of late-arriving readings on the incremental sync: lost intervals and incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions import clock
from meterflow.operators.dimensions import select_distinct_meters
from meterflow.operators.readings import filter_measures, measure_predicate_sql
from meterflow.schedule import INTERVAL_MINUTES, Schedule

CANDIDATE_LAGS = (0, 15, 30, 60, 120, 240, 480, 1440)


def simulate_late_arrival_losses(
    readings: DataFrame, roster: DataFrame, schedule: Schedule
) -> DataFrame:
    """Simulate a sync run at every step and return each interval's load status.

    The simulation covers the schedule's default start through its current tick. Checkpoints only
    advance, so an interval can be loaded only by the first run at which it has both arrived and
    passed the cutoff. It is ``loaded`` if it is at least one step past that run's checkpoint.
    Otherwise it is ``lost`` once the checkpoint has passed it, and ``waiting`` until then.
    """
    step = schedule.step_minutes
    start = clock.timestamp_ntz_literal(schedule.default_start)
    ready_at = F.greatest(
        "arrived_at", F.col("ts") + clock.minutes(schedule.lag_minutes)
    )
    intervals = (
        filter_measures(readings, ["i_a"])
        .filter(
            F.col("received_at").isNotNull()
            & (F.col("ts") >= start + clock.minutes(step))
        )
        .withColumn("ts", clock.bucket_start("ts", 1))
        .groupBy(schemas.INTERVAL_KEY)
        .agg(F.min("received_at").alias("arrived_at"))
        .join(select_distinct_meters(roster), "meter_id")
        .withColumn("minute", clock.minutes_between(start, "ts"))
        .withColumn("chance", clock.ceil_interval(ready_at, step))
        .withColumn(
            "offered", F.col("chance") <= clock.timestamp_ntz_literal(schedule.tick)
        )
    )

    meter_window = Window.partitionBy("meter_id")
    prior_runs_window = meter_window.orderBy("run").rangeBetween(
        Window.unboundedPreceding, -1
    )
    checkpoint_cols = {
        "found": F.coalesce(F.max("checkpoint").over(prior_runs_window), F.lit(0)),
        "final": F.max("checkpoint").over(meter_window),
    }
    is_loaded_sql = f"offered AND minute >= found + {step}"
    status_sql = f"""
        CASE WHEN {is_loaded_sql} THEN 'loaded'
             WHEN minute < final + {step} THEN 'lost'
             ELSE 'waiting' END"""
    return (
        _with_checkpoint(
            intervals.withColumn("run", clock.slot_number("chance", step)), step
        )
        .withColumns(checkpoint_cols)
        .selectExpr(
            "meter_id",
            "ts",
            "arrived_at",
            f"if({is_loaded_sql}, chance, NULL) AS loaded_at",
            f"{status_sql} AS status",
        )
    )


def _with_checkpoint(intervals: DataFrame, step: int) -> DataFrame:
    """Add the meter's ``checkpoint`` after each interval's run, in minutes since the start.

    A run advances the checkpoint to its latest interval if that is at least one step ahead. Only
    an interval that sets a new running maximum among eligible (``offered``) intervals can advance
    it, and one that raises the maximum by at least a full step (counted in ``n_leaps``) always
    does. The rule therefore needs sequential evaluation only for the few off-grid maxima
    (``records``) since the last full-step increase.
    """
    order_by = ["run", F.desc("minute")]
    meter_window = Window.partitionBy("meter_id").orderBy(*order_by)
    prior_rows_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_window = Window.partitionBy("meter_id", "n_leaps").orderBy(*order_by)
    prev_max = F.coalesce(
        F.expr("max(if(offered, minute, NULL))").over(prior_rows_window), F.lit(0)
    )
    checkpoint_sql = (
        f"aggregate(records, 0L, (at, next) -> if(next >= at + {step}, next, at))"
    )
    return (
        intervals.withColumn(
            "gain", F.when(F.col("offered"), F.col("minute") - prev_max)
        )
        .withColumn("n_leaps", F.count_if(F.col("gain") >= step).over(meter_window))
        .withColumn(
            "records",
            F.expr("collect_list(if(gain > 0, minute, NULL))").over(segment_window),
        )
        .withColumn("checkpoint", F.expr(checkpoint_sql))
    )


def compute_lag_tradeoff(
    readings: DataFrame, lags: Sequence[int] = CANDIDATE_LAGS
) -> DataFrame:
    """Count the intervals available at their first eligible run, per day and lag in minutes.

    ``n_ready`` counts intervals whose phase A current has arrived by that run, and ``n_complete``
    those with every measure they eventually receive. Readings with no arrival time are ignored.
    """
    first_arrivals = [
        f"min(if({measure_predicate_sql(m)}, received_at, NULL))"
        for m in schemas.MEASURES
    ]
    intervals = (
        filter_measures(readings, schemas.MEASURES)
        .withColumn("ts", clock.bucket_start("ts", 1))
        .groupBy(schemas.INTERVAL_KEY)
        .agg(
            F.expr(
                f"min(if({measure_predicate_sql('i_a')}, received_at, NULL)) AS ready_at"
            ),
            F.expr(f"greatest({', '.join(first_arrivals)}) AS complete_at"),
        )
        .filter("ready_at IS NOT NULL")
    )

    def lag_threshold(arrival_col: str) -> Column:
        last_run_before_arrival = clock.ceil_interval(arrival_col) - clock.minutes(
            INTERVAL_MINUTES
        )
        return clock.minutes_between("ts", last_run_before_arrival)

    lag_histogram = intervals.groupBy(
        clock.interval_day("ts").alias("day"),
        lag_threshold("ready_at").alias("to_ready"),
        lag_threshold("complete_at").alias("to_complete"),
    ).count()
    return (
        lag_histogram.withColumn("lag_minutes", F.explode(F.lit(list(lags))))
        .groupBy("day", "lag_minutes")
        .agg(
            F.sum("count").alias("n_intervals"),
            F.expr("sum(if(lag_minutes > to_ready, count, 0)) AS n_ready"),
            F.expr("sum(if(lag_minutes > to_complete, count, 0)) AS n_complete"),
        )
    )
