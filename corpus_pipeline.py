"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
label and benchmark tables. Every stage except the last preserves the input columns. Null text is
treated as empty, and empty tables are supported. Run it with::

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import build_session
from meterflow.llm import bpe, queries
from meterflow.llm.decontamination import drop_leaks, find_leaks
from meterflow.llm.quality import filter_by_quality
from meterflow.llm.secret_scan import redact_secrets
from meterflow.llm.simhash import drop_near_duplicates
from meterflow.llm.tables import read_table
from meterflow.sinks.filesystem import HadoopDirectory
from meterflow.sinks.scratch import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier trained on the labelled data in ``sf_dir``."""
    return filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest-id document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item."""
    return drop_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars``."""
    n_chars = F.coalesce(F.length("text"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE ``ids`` and flag whether they round-trip to its text."""
    vocabulary = bpe.load_vocabulary(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    return bpe.encode_and_verify(docs, vocabulary)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Output is written under ``out_dir``, which defaults to shared scratch space. Each stage writes
    to a staging directory that is renamed on success, so a rerun with the same ``out_dir`` resumes
    after the last completed stage.
    """
    root = HadoopDirectory(spark, out_dir or create_scratch_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not root.exists(name):
            staging_dir = root.new_subfolder("draft-")
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename(name)
        docs = spark.read.parquet(f"{root.path}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    encoded = run(build_session(), args.data_dir, args.out_dir)
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
