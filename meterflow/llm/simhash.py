"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import map_slices
from meterflow.llm.columns import utf8_bytes
from meterflow.llm.pigeonhole import N_BITS, find_near_pairs
from meterflow.operators.components import connected_components
from meterflow.operators.skew import salted_join
from meterflow.sinks.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A
    text shorter than ``shingle_words`` forms a single shingle, and one with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, N_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply ``compute_simhash`` to a text column, treating null as empty."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    return map_slices(utf8_bytes(text), "bigint", lambda: hash_batch)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the pair search. Texts without words all have fingerprint zero. A row with a
    null ID adds no edges, and gets a component only if a row with an ID has the same fingerprint.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(find_near_pairs(nodes, max_distance))
    components = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    grouped = salted_join(
        fingerprints, components.hint("merge"), "left", ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, with all its columns.

    Among rows with the same ID, the one whose text sorts first is kept. Rows with a null ID belong
    to no group and are deduplicated by exact text.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicates = groups.filter("doc_id != component_id").select("doc_id")
    fallback_key = F.when(F.col("doc_id").isNull(), F.sha2(utf8_bytes(), 256))
    key = F.coalesce(F.col("doc_id").cast("string"), fallback_key).alias("key")
    keyed_rows = docs.select(key, F.struct("*").alias("row"))
    retained = keyed_rows.join(
        duplicates.selectExpr("string(doc_id) AS key").hint("merge"), "key", "left_anti"
    )
    window = Window.partitionBy("key").orderBy("row.text")
    return (
        retained.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )
