"""Schemas and reader for the corpus tables, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting and casting the columns in ``SCHEMAS``. Raises if one is missing."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    columns = map(str.split, SCHEMAS[name].split(","))
    return df.select(*(df[column].cast(data_type) for column, data_type in columns))
