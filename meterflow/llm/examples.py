"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import null_to_empty
from meterflow.sinks.scratch import materialize


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` documents, sampled by id hash.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for
    one document are averaged. If an id has multiple texts, the lexicographically smallest is used.
    """
    avg_labels = labels.groupBy("doc_id").agg(F.avg(label_col).alias("label")).dropna()
    matched_labels = avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", null_to_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
