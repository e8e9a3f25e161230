"""Distributed row numbering for groups of any size.

A window function would sort each group in a single task. Here the whole table is range-partitioned
and sorted, so a large group spans several partitions (the ``piece`` column), and its row numbers
are offset by its row count in earlier partitions. Only the first and last group of each partition
matter for these offsets, so the offsets are always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.sinks.scratch import checkpoint, materialize


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group of non-null ``keys``, ordered by ``order_by``.

    This takes one shuffle, and the result is sorted by the keys and the row number.
    """

    def number_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_number = None, 0
        for batch in batches:
            key_changed = reduce(
                pc.or_, (pc.not_equal(batch[k][1:], batch[k][:-1]) for k in keys)
            )
            boundaries = np.flatnonzero(key_changed) + 1
            continues_group = batch.select(keys)[:1].to_pylist() == last_key
            group_starts = np.full(len(batch), -last_number if continues_group else 0)
            group_starts[boundaries] = boundaries
            row_numbers = np.arange(1, len(batch) + 1) - np.maximum.accumulate(
                group_starts
            )
            last_key = batch.select(keys)[-1:].to_pylist()
            last_number = row_numbers[-1]
            yield batch.append_column(output_col, pa.array(row_numbers))

    # Break ties by input partition ID so that many exact duplicates can span several partitions.
    sorted_df = df.withColumn("piece", F.spark_partition_id()).orderBy(
        *keys, *order_by, "piece"
    )
    partitioned_df = sorted_df.withColumn("piece", F.spark_partition_id())
    schema = schemas.build_schema(partitioned_df.schema, **{output_col: schemas.LONG})
    numbered_df = checkpoint(partitioned_df.mapInArrow(number_partition, schema))

    sizes_df = numbered_df.groupBy("piece", *keys).agg(F.max(output_col).alias("n"))
    group = F.struct(*keys, "n")
    boundary_groups_df = sizes_df.groupBy("piece").agg(
        F.array_distinct(F.array(F.min(group), F.max(group)))
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*keys).orderBy("piece")
    ) - F.col("n")
    offsets_df = boundary_groups_df.toDF("piece", "ends").select(
        "piece", F.inline("ends")
    )
    offsets_df = offsets_df.select("piece", *keys, preceding_count.alias("offset"))
    row_number = (F.col(output_col) + F.coalesce("offset", F.lit(0))).alias(output_col)
    return numbered_df.join(F.broadcast(offsets_df), ["piece", *keys], "left").select(
        *df.columns, row_number
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, using only built-in functions."""
    position_cols = {
        "piece": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats_df = sorted_df.groupBy("piece").agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    offset = F.sum("n").over(Window.orderBy("piece")) - F.col("last")
    joined_df = sorted_df.join(
        F.broadcast(partition_stats_df.select("piece", offset.alias("shift"))), "piece"
    )
    return joined_df.select(*df.columns, F.expr("position + shift").alias(output_col))
