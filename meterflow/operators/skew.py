"""Broadcast and salted joins of raw rows to a lookup table when the join key may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_KEY = "spark.meterflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Estimated size per row and per field in a join's hash table, excluding string data.
_ROW_BYTES = 32
_FIELD_BYTES = 16

_SAMPLE_FRACTION = 0.01

# Salt buckets are hashed to tasks; keep them small so a collision does not double a task's input.
_SALT_BUCKETS_PER_TASK = 8


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast size limit in bytes for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of one row of ``df``, excluding string data."""
    return _ROW_BYTES + _FIELD_BYTES * len(df.columns)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether a flat table, including its string data, is within the broadcast limit."""
    length_exprs = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    total_bytes = lookup_df.selectExpr(
        f"sum({' + '.join([f'{estimate_row_bytes(lookup_df)}L', *length_exprs])})"
    ).first()[0]
    return (total_bytes or 0) <= get_broadcast_limit(lookup_df)


def broadcast_if_fits(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup_df`` is small enough, for joins that need no salting."""
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, how: str, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, without overloading a task on hot keys.

    The lookup is broadcast if its measured size is within the limit, so ``df`` is not shuffled.
    Otherwise a salted join is used. ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, how, list(keys))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, how: str, keys: list[str]
) -> DataFrame:
    """Run a shuffle join that salts each skewed key in proportion to its share of the rows.

    Only the lookup rows of skewed keys are replicated. The salt is a hash of the row and its input
    partition ID, so it spreads out exact duplicates and is deterministic across task retries.
    """
    skewed_keys_df = F.broadcast(_find_skewed_keys(df, keys))
    n_salts = F.coalesce("n_salts", F.lit(1))
    row_hash = F.hash(*df.columns, F.spark_partition_id())
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
    salted_df = df.join(skewed_keys_df, keys, "left").select(
        *df.columns, salt.alias("salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated_df = lookup_df.join(skewed_keys_df, keys, "left").select(
        *lookup_df.columns, exploded_salt.alias("salt")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that are too frequent for one salt bucket, and how many buckets each needs.

    There are fewer such keys than buckets, regardless of input size. They are collected once, so
    that both sides of the join use the same sample.
    """
    spark = df.sparkSession
    n_buckets = _SALT_BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = (
        df.select(keys).sample(fraction=_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    )
    key_fraction = F.col("count") / key_counts_df.select(F.sum("count")).scalar()
    salt_counts_df = key_counts_df.select(
        *keys, F.ceil(key_fraction * n_buckets).cast("int").alias("n_salts")
    )
    return spark.createDataFrame(
        salt_counts_df.filter("n_salts > 1").toArrow(), salt_counts_df.schema
    )
