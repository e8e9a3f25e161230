"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "ßi", "ñu", "dra", "pel")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "one two",
    "\0",
    "It's 12,5% ~ they'll   go\n\n now ",
    "É ß İ ǅ e\N{COMBINING ACUTE ACCENT} 漢字かな 😀👩‍👩‍👧 ٣",
    "x \N{NO-BREAK SPACE}\x1c\x85\N{LINE SEPARATOR}x",
    "<|endoftext|> <|startoftext|>",
    "a" * 700,
    "ab " * 200,
    "!?" * 90,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "key",
    "row",
    "place",
    "start",
    "end",
    "data",
    "ids",
    "label",
    "weight",
    "count",
    "fingerprint",
    "text_hash",
    "row_hash",
    "item_id",
    "spans",
    "shard",
    "anchors",
    "verdict",
)


def prose(seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(("",) * 12 + (",", ".", ".\n")) for word in words)


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, extreme and null IDs, and a duplicate row and ID."""
    extreme_id_rows = (-(2**63), prose(1, 40)), (2**63 - 1, prose(2, long_words))
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), *extreme_id_rows]
    return [
        *rows,
        (None, prose(3, 40)),
        *[(2000, prose(4, 40))] * 2,
        (2000, prose(5, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs = table(spark, "doc_id bigint, text string", rows)
    metadata_cols = {"lang": F.lit(None).cast("string"), "source": F.lit("test")}
    metadata_cols["n_chars"] = F.length("text").cast("bigint")
    return docs.withColumns(
        metadata_cols | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("x"))
    ).repartition(3)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_schema = pa.schema(
        (name, arrow_types[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows ascending with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
