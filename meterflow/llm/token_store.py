"""On-disk storage for token IDs, bit-packed to the minimum width the vocabulary allows.

A store is a directory containing ``manifest.json`` and Parquet files with one row per *block*::

    shard, offset   the shard number and the block's token offset within that shard
    n_ids           the number of tokens in the block
    first_doc, last_doc, doc_ids, lengths
                    the block's documents (never split, in ascending order) and their token counts
    packed          the token IDs; token i starts at bit i * bits, least significant bit first

The manifest is written last and records ``bits`` and each shard's starting token offset. This allows
random access by position: Parquet statistics skip to the block, and the byte offset is computed.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.batches import (
    binary_array,
    get_lengths,
    list_array,
    lengths_to_offsets,
    enable_memory_reuse,
    iter_slices,
)
from meterflow.llm.columns import null_to_empty, text_hash
from meterflow.llm.encoders import TextEncoder, WordEncoder
from meterflow.llm.packing import min_bit_width, pack_bits, unpack_bits
from meterflow.sinks.filesystem import HadoopDirectory

MANIFEST_FILE = "manifest.json"
TOKENS_PER_BLOCK = 2**15
SHARD_BYTES = 2**27

_BLOCK_SCHEMA = (
    "shard int, offset bigint, n_ids bigint, first_doc bigint, last_doc bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, packed binary"
)
_SLICE_BYTES = 2**22

# Keep row groups small: readers load and skip data one whole row group at a time.
_PARQUET_OPTIONS = {"parquet.block.size": 2**23, "parquet.enable.dictionary": False}


class TokenStore:
    """Reader for a completed store written by ``write_tokens``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = HadoopDirectory(spark, path)
        manifest = json.loads(root.read_text(MANIFEST_FILE))
        self.bits: int = manifest["bits"]
        self.n_ids: int = manifest["shard_starts"][-1]
        self._shard_starts = np.array(manifest["shard_starts"])
        self.blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(
            f"{root.path}/{manifest['blocks']}"
        )

    def documents(
        self, doc_ids: Collection[int] | None = None, raw: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset) and ``ids`` for all or the given documents.

        If ``raw`` is true, ``ids`` holds the bytes of little-endian 32-bit integers instead of an array.
        """
        bits, shard_starts = self.bits, self._shard_starts

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            enable_memory_reuse()
            for block in _iter_rows(batches):
                offsets = lengths_to_offsets(block["lengths"])
                ids = unpack_bits(block["packed"], bits, 0, block["n_ids"]).astype(
                    "<i4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": shard_starts[block["shard"]]
                        + block["offset"]
                        + offsets[:-1],
                        "ids": (
                            binary_array(ids, 4 * offsets)
                            if raw
                            else list_array(ids, offsets)
                        ),
                    }
                )

        schema = f"doc_id bigint, start bigint, ids {'binary' if raw else 'array<int>'}"
        if doc_ids is None:
            return self.blocks.mapInArrow(unpack_blocks, schema)
        min_id = min(doc_ids, default=0)
        max_id = max(doc_ids, default=0)
        has_requested_doc = F.arrays_overlap(
            "doc_ids", F.lit(list(doc_ids)).cast("array<bigint>")
        )
        blocks = self.blocks.filter(
            f"last_doc >= {min_id} AND first_doc <= {max_id}"
        ).filter(has_requested_doc)
        return blocks.mapInArrow(unpack_blocks, schema).filter(
            F.col("doc_id").isin(*doc_ids)
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at positions ``[start, stop)``, as one ``start``, ``ids`` row per block."""
        bits, shard_starts = self.bits, self._shard_starts

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                block_start = int(shard_starts[block["shard"]]) + block["offset"]
                low = max(start - block_start, 0)
                high = min(stop - block_start, block["n_ids"])
                if low < high:
                    ids = unpack_bits(block["packed"], bits, low, high).astype(np.int32)
                    yield pa.record_batch({"start": [block_start + low], "ids": [ids]})

        first_shard, last_shard = (
            np.searchsorted(shard_starts, [start, stop], "right").clip(1) - 1
        )
        start_offset = start - shard_starts[first_shard]
        stop_offset = stop - shard_starts[last_shard]
        blocks = self.blocks.filter(
            f"(shard > {first_shard} OR shard = {first_shard} AND offset + n_ids > {start_offset}) "
            f"AND (shard < {last_shard} OR shard = {last_shard} AND offset < {stop_offset})"
        )
        return blocks.mapInArrow(unpack_blocks, "start bigint, ids array<int>")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    block_ids: int = TOKENS_PER_BLOCK,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Tokenize every row, append ``end_id``, and write the token IDs in ascending ``doc_id`` order.

    ``by_word`` produces the same IDs several times faster for tokenizers that ``WordEncoder`` supports.
    Each shard holds about ``shard_bytes`` of text, or less if needed to use all cores.

    Null or empty text produces only ``end_id``. Null document IDs sort first, and rows with duplicate
    IDs are all stored. A failed write can be retried, but a completed store is never overwritten.
    """
    root = HadoopDirectory(docs.sparkSession, path)
    if root.glob(MANIFEST_FILE):
        raise FileExistsError(f"{path} already holds token ids")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = min_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        encode = (WordEncoder if by_word else TextEncoder)(tokenizer_json)
        token_offset = 0
        for batch in batches:
            for row_slice in iter_slices(get_lengths(batch["text"]), _SLICE_BYTES):
                ids, offsets = encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                yield _build_block_batch(
                    batch[row_slice], ids, lengths, token_offset, bits, block_ids
                )
                token_offset += len(ids)
        del encode
        pa.default_memory_pool().release_unused()

    sort_columns = ["doc_id", "text_hash"]
    texts = docs.select(
        "doc_id", null_to_empty().alias("text"), text_hash().alias("text_hash")
    )
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        1 + n_bytes // shard_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(
        n_shards, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    shards = sorted_texts.select(
        F.spark_partition_id().alias("shard"), "doc_id", "text"
    )
    blocks_dir = root.new_subfolder("blocks-")
    shards.mapInArrow(pack_shard, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(blocks_dir.path)

    blocks = docs.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(blocks_dir.path)
    shard_sizes = dict(blocks.groupBy("shard").sum("n_ids").collect())
    starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    )
    manifest = {
        "blocks": blocks_dir.name,
        "bits": bits,
        "shard_starts": starts.tolist(),
    }
    root.create_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(docs.sparkSession, path)


def _build_block_batch(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    lengths: np.ndarray,
    token_offset: int,
    bits: int,
    block_size: int,
) -> pa.RecordBatch:
    doc_slices = list(iter_slices(lengths, block_size))
    doc_bounds = np.array([0, *(doc_slice.stop for doc_slice in doc_slices)])
    token_bounds = lengths_to_offsets(lengths)[doc_bounds]
    doc_id_ranges = pa.array(
        [pc.min_max(docs["doc_id"][doc_slice]) for doc_slice in doc_slices]
    )
    return pa.record_batch(
        {
            "shard": docs["shard"][: len(doc_slices)],
            "offset": token_offset + token_bounds[:-1],
            "n_ids": np.diff(token_bounds),
            "first_doc": doc_id_ranges.field("min"),
            "last_doc": doc_id_ranges.field("max"),
            "doc_ids": list_array(docs["doc_id"], doc_bounds),
            "lengths": list_array(lengths, doc_bounds),
            "packed": [
                pack_bits(block_tokens, bits)
                for block_tokens in np.split(ids, token_bounds[1:-1])
            ],
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
