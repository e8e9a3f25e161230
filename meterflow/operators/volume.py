"""Helpers to reduce shuffle volume and keep partition sizes stable as the input grows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import get_broadcast_limit, estimate_row_bytes

TASK_BYTES_KEY = "spark.meterflow.taskBytes"
DEFAULT_TASK_BYTES = 256 * 2**20

# Estimated size of one 64-bit Bloom filter word, stored as a row in a join's hash table.
_WORD_BYTES = 64


def estimate_partition_count(df: DataFrame, bytes_per_row: int | None = None) -> int:
    """Count ``df`` and estimate how many partitions it needs for each to fit in task memory."""
    spark = df.sparkSession
    max_task_bytes = int(spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES)))
    n_partitions = math.ceil(
        df.count() * (bytes_per_row or estimate_row_bytes(df)) / max_task_bytes
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_size(
    df: DataFrame, *keys: str, bytes_per_row: int | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``estimate_partition_count`` partitions.

    Grouping by ``keys``, or a superset of them, then needs no further shuffle. This suits many
    small groups, where partial aggregation saves little and makes each input task build, and then
    spill, a hash table of its entire input.
    """
    return df.repartition(estimate_partition_count(df, bytes_per_row), *keys)


def apply_bloom_filter(
    df: DataFrame, digest: Column, digests_df: DataFrame
) -> DataFrame:
    """Keep rows whose 64-bit ``digest`` is in ``digests_df.digest``, plus some false positives.

    The Bloom filter is sized to the broadcast limit, so ``df`` is never shuffled. The false
    positive rate grows with the number of digests, so an exact match must follow.
    """
    n_words = max(1, get_broadcast_limit(df) // _WORD_BYTES)
    word_index = F.expr(f"pmod(shiftright(digest, 18), {n_words})")
    bit_sql = "shiftleft(1L, int(shiftright(digest, {}) & 63))".format
    bit_mask = F.expr(" | ".join(map(bit_sql, (0, 6, 12))))
    bloom_df = digests_df.groupBy(word_index.alias("word")).agg(
        F.bitwise_not(F.bit_or(bit_mask)).alias("unset")
    )
    probed_df = df.withColumn("digest", digest).join(
        F.broadcast(bloom_df), word_index == F.col("word")
    )
    return probed_df.filter(bit_mask.bitwiseAND(F.col("unset")) == 0).select(df.columns)
