"""Bloom filter cascades: exact membership tests over a known key universe, as column expressions.

The first filter of a cascade holds the members, the second holds the false positives of the first,
the third holds the members that pass the second, and so on until no false positives remain. A key
is a member if it passes an odd number of consecutive levels (Larisch et al., "CRLite", 2017). The
size grows with the number of members, but only logarithmically with the size of the universe.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import let
from meterflow.operators.skew import BROADCAST_BYTES_KEY, get_broadcast_limit
from meterflow.sinks.scratch import materialize

# Lower than the size-optimal rate, because each extra level costs a few Spark jobs.
MAX_FALSE_POSITIVE_RATE = 1 / 64


class BloomFilter(NamedTuple):
    """A Bloom filter whose bit array is stored as 64-bit words."""

    depth: int
    n_hashes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
                )
                == 1
            )

        return F.forall(
            self.hashes(), lambda hash_idx: let(self.bit(key, hash_idx), is_set)
        )

    def hashes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def bit(self, key: Column, hash_idx: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.depth), hash_idx, key), F.lit(64 * len(self.words))
        )


class BloomCascade(NamedTuple):
    """A sequence of Bloom filters, each holding the false positives of the previous level."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is only exact for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    max_false_rate: float = MAX_FALSE_POSITIVE_RATE,
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from the rest of ``universe``.

    Both inputs need a non-null ``key`` column. Duplicate keys are allowed, and the universe may
    include members. The universe is scanned twice, and only keys that pass the first level are
    shuffled. The cascade is serialized with every task, so ``ValueError`` is raised if it would
    exceed the broadcast limit.
    """
    included = materialize(members.select("key").distinct())
    excluded = universe.select("key")
    n_included = included.count()
    n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while n_included:
        fp_rate = min(max_false_rate, n_included / (math.sqrt(2) * max(n_excluded, 1)))
        n_words = math.ceil(-n_included * math.log(fp_rate) / math.log(2) ** 2 / 64)
        if 8 * (
            n_words + sum(len(level.words) for level in levels)
        ) > get_broadcast_limit(members):
            raise ValueError(
                f"the filters of {n_included} keys need a higher {BROADCAST_BYTES_KEY}"
            )
        level = _populate_filter(
            BloomFilter(len(levels), math.ceil(-math.log2(fp_rate)), [0] * n_words),
            included,
        )
        levels.append(level)
        positives = excluded.filter(level.passes(F.col("key"))).distinct()
        included, excluded = (
            materialize(materialize(positives).join(included, "key", "left_anti")),
            included,
        )
        n_included, n_excluded = included.count(), n_included
    return BloomCascade(levels)


def might_contain(hashes: DataFrame, value: Column) -> Column:
    """Test whether ``value`` may be in ``hashes``, a single-column DataFrame of 64-bit hashes.

    Uses one blocked Bloom filter that sets four bits of a single word per hash, so there are no
    false negatives and few false positives. The filter takes two bytes per hash, capped at the
    broadcast limit. Reaching the cap only raises the false positive rate.
    """
    n_words = max(1, min(hashes.count() // 4, get_broadcast_limit(hashes) // 8))

    def get_index_and_mask(hash_col: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("bigint")
        bits = (
            F.shiftright(hash_col, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
        )
        masks = (F.call_function("shiftleft", one, bit) for bit in bits)
        mask = reduce(lambda acc, x: acc.bitwiseOR(x), masks)
        return F.pmod(F.shiftright(hash_col, 24), F.lit(n_words)).cast("int"), mask

    zero_words = hashes.sparkSession.range(n_words).selectExpr(
        "int(id) AS place", "0L AS word"
    )
    word_masks = zero_words.union(hashes.select(*get_index_and_mask(hashes[0])))
    merged = word_masks.groupBy("place").agg(F.bit_or("word").alias("word"))
    words = materialize(
        merged.selectExpr("sort_array(collect_list(struct(*))).word AS words")
    )
    word_idx, mask = get_index_and_mask(value)
    return F.get(words.scalar(), word_idx).bitwiseAND(mask) == mask


def _populate_filter(level: BloomFilter, keys: DataFrame) -> BloomFilter:
    exploded = keys.select("key", F.explode(level.hashes()).alias("number"))
    bits = exploded.select(level.bit(F.col("key"), F.col("number")).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    for word_idx, word in words.toLocalIterator():
        level.words[word_idx] = word
    return level
