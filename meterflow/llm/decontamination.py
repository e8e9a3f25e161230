"""Finding short benchmark items inside long documents, with built-in functions only.

An item leaks into a document if the document holds a given share of its shingles. MinHash measures
resemblance, not containment, and a short item hardly resembles a long document. So documents are
signed in blocks of fixed size, and items are partitioned by size, as in LSH Ensemble (Zhu et al.,
2016). Within a partition, containment implies a least chance of each MinHash meeting a block's, and
that fixes how many hash functions its items need and how many must hit. Every candidate is then
verified on the shingles themselves.

An item shorter than a shingle is a single shingle of its own length. It needs no MinHash, and is
looked up among all runs of as many words in each document.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bloom import might_contain
from meterflow.llm.columns import (
    index_range,
    let,
    null_to_empty,
    shingles,
    text_hash,
    words,
)
from meterflow.operators.skew import fits_broadcast, lookup_join
from meterflow.sinks.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_RATE = 1e-6

BLOCK_SHINGLES = 16
_MIN_HASHES = 48
_N_PARTITIONS = 31


class MinHashParams(NamedTuple):
    """How many MinHash values the items of a partition get, and how many make a candidate."""

    n_hashes: int
    min_hits: int


def tune_minhash(
    least_size: int, min_containment: float, miss_rate: float
) -> MinHashParams:
    """Settings that miss a leaked item of ``least_size`` shingles or more at most at that rate.

    A hash function hits if some shared shingle is the least of both the item and its block. That
    holds wherever in the document the shared shingles lie.
    """
    hit = min_containment * least_size / (least_size + BLOCK_SHINGLES - 1)
    n_hashes = max(_MIN_HASHES, math.ceil(math.log(miss_rate) / math.log1p(-hit)))
    missed = 0.0
    for hits in range(n_hashes + 1):
        missed += math.comb(n_hashes, hits) * hit**hits * (1 - hit) ** (n_hashes - hits)
        if missed > miss_rate:
            break
    return MinHashParams(n_hashes, max(hits, 1))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """One row for each document and item (``item_id``, ``text``) that has leaked into it.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the item's ``n_shingles``, how many of
    them the document has (``n_shared``), and that share (``containment``). Case and punctuation are
    ignored. No false leak is reported, and a true one is missed at most at ``miss_rate``.

    Texts without words match nothing, and an item shorter than a shingle every document that has
    its words in a row. Null ids are reported as they are, and repeated rows once.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    known = materialize(
        items.select(
            "item_id", null_to_empty().alias("item"), text_hash().alias("item_hash")
        ).distinct()
    )
    tunings = [
        tune_minhash(2**power, min_containment, miss_rate)
        for power in range(_N_PARTITIONS)
    ]
    index = materialize(_minhash_items(known, shingle_words, tunings))
    n_hashes, lengths = index.agg(F.max("n_hashes"), F.collect_set("length")).first()
    short_lengths = sorted({*lengths} - {shingle_words})

    texts = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", null_to_empty()).alias("row_hash")
    )
    signatures = _minhash_blocks(texts, shingle_words, n_hashes or 1)
    if short_lengths:
        signatures = signatures.union(_hash_ngrams(texts, short_lengths))
    if not fits_broadcast(index):
        # The join will shuffle, so spare it the blocks' many values that no item has.
        signatures = signatures.filter(
            might_contain(index.select("minhash"), F.col("minhash"))
        )
    hits = lookup_join(
        signatures, index.drop("n_hashes", "length"), "inner", ["minhash"]
    )
    counted = hits.distinct().groupBy("row_hash", "item_hash", "min_hits").count()
    # A document's candidates are at most the benchmark's items.
    candidates = materialize(
        counted.filter("count >= min_hits")
        .groupBy("row_hash")
        .agg(F.to_json(F.collect_list("item_hash")).alias("item_hashes"))
    )

    suspects = lookup_join(texts, candidates, "inner", ["row_hash"]).select(
        "doc_id",
        text_hash().alias("text_hash"),
        _multi_length_shingles([shingle_words, *short_lengths]).alias("shingles"),
        "item_hashes",
    )
    listed = F.explode(F.from_json("item_hashes", "array<bigint>"))
    pairs = suspects.withColumn("item_hash", listed).drop("item_hashes")
    wanted = F.array_distinct(shingles("item", shingle_words))
    measured = materialize(
        lookup_join(pairs, known, "inner", ["item_hash"]).select(
            "doc_id",
            "text_hash",
            "item_id",
            F.size(wanted).cast("bigint").alias("n_shingles"),
            F.size(F.array_intersect("shingles", wanted))
            .cast("bigint")
            .alias("n_shared"),
        )
    )
    rated = measured.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    return rated.filter(F.col("containment") >= min_containment).distinct()


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows that are not among the ``leaks`` of ``find_leaks``, with all their columns."""
    listed = materialize(leaks.select("doc_id", "text_hash").distinct())
    if fits_broadcast(listed):
        listed = F.broadcast(listed)
    same_id = docs["doc_id"].eqNullSafe(listed["doc_id"])
    same_text = text_hash(docs["text"]) == listed["text_hash"]
    return docs.join(listed, same_id & same_text, "left_anti")


def _multi_length_shingles(lengths: list[int]) -> Column:
    return F.concat(*(shingles("text", length) for length in lengths))


def _minhash_seeds(n_hashes: Column) -> Column:
    return F.transform(index_range(n_hashes), lambda number: F.xxhash64(number))


def _rehash(shingle_hash: Column, seed: Column) -> Column:
    return F.xxhash64(shingle_hash.bitwiseXOR(seed))


def _minhash_items(
    items: DataFrame, shingle_words: int, tunings: list[MinHashParams]
) -> DataFrame:
    """A row for each MinHash of each item; partition ``p`` has from ``2**p`` shingles on.

    ``length`` is the words in each of the item's shingles. An item shorter than a shingle has one
    row, with the plain hash of its words.
    """
    hashes = F.transform(
        shingles("item", shingle_words), lambda shingle: F.xxhash64(shingle)
    )
    length = F.least(F.size(words("item")), F.lit(shingle_words)).alias("length")
    hashed = items.select(
        "item_hash", length, F.array_distinct(hashes).alias("hashes")
    ).distinct()
    is_short = F.col("length") < shingle_words
    partition = F.length(F.bin(F.size("hashes"))) - 1
    settings = {
        name: F.when(is_short, 1).otherwise(F.lit(list(values))[partition])
        for name, values in zip(MinHashParams._fields, zip(*tunings))
    }
    tuned = hashed.withColumns(settings).withColumn(
        "seed", F.explode(_minhash_seeds(F.col("n_hashes")))
    )
    least = F.array_min(F.transform("hashes", lambda own: _rehash(own, F.col("seed"))))
    minhash = F.when(is_short, F.get("hashes", 0)).otherwise(least)
    return tuned.select(
        "item_hash", "length", *settings, minhash.alias("minhash")
    ).dropna()


def _hash_ngrams(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each distinct run of so many words in each text, hashed as a short item is."""
    runs = texts.select(
        "row_hash",
        F.explode(F.array_distinct(_multi_length_shingles(lengths))).alias("run"),
    )
    return runs.select("row_hash", F.xxhash64("run").alias("minhash"))


def _minhash_blocks(texts: DataFrame, shingle_words: int, n_hashes: int) -> DataFrame:
    """A row for each MinHash of each block of each text. The last block repeats its last shingle.

    A block's shingles are columns, so that their minima come from generated code.
    """
    names = [f"hash{i}" for i in range(BLOCK_SHINGLES)]

    def in_blocks(own: Column) -> Column:
        def block(first: Column) -> Column:
            places = (
                F.least(first + i, F.size(own) - 1) for i in range(BLOCK_SHINGLES)
            )
            return F.struct(
                *(F.xxhash64(own[at]).alias(name) for at, name in zip(places, names))
            )

        return F.transform(index_range(F.size(own), BLOCK_SHINGLES), block)

    hashed = texts.withColumn("blocks", let(shingles("text", shingle_words), in_blocks))
    blocks = hashed.select("row_hash", F.inline_outer("blocks"))
    seeded = blocks.withColumn("number", F.explode(index_range(F.lit(n_hashes))))
    seeded = seeded.withColumn("seed", F.xxhash64("number"))
    least = F.least(*(_rehash(F.col(name), F.col("seed")) for name in names))
    return seeded.select("row_hash", least.alias("minhash"))
