"""Queries that run each operator on a directory of tables with its default settings.

Texts and token ids are reported as digests, which makes it easy to compare runs or systems.
Classifiers are trained on a subset of the labels; the rest are flagged as held out for evaluation.
"""

from __future__ import annotations

import os
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe
from meterflow.llm.decontamination import find_leaks
from meterflow.llm.quality import MIN_SCORE, QualityModel, fit_quality, score_quality
from meterflow.llm.secret_scan import PATTERN_KINDS, scan_secrets
from meterflow.llm.simhash import group_near_duplicates
from meterflow.llm.suffix_dedup import remove_repeated_spans
from meterflow.llm.tables import read_table
from meterflow.llm.token_store import write_tokens
from meterflow.llm.toxicity import fit_toxicity, score_toxicity
from meterflow.llm.url_filter import classify_urls
from meterflow.sinks.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
_TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).drop("text_hash")


def _shingles_sql(table: str, id_col: str, lengths_sql: str) -> str:
    return rf"""(
        SELECT DISTINCT {id_col}, unnest([array_to_string(words[i:i + n - 1], ' ')
                                       FOR i IN range(1, len(words) - n + 2)]) AS shingle, n
        FROM (SELECT *, unnest({lengths_sql}) AS n
              FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
                    FROM {table}))
        WHERE len(words) > 0)"""


BENCHMARK_LEAKS_SQL = f"""
    WITH wanted AS {_shingles_sql("benchmark", "item_id", "[least(len(words), 5)]")}
    SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM wanted)
    JOIN {_shingles_sql("documents", "doc_id", "(SELECT list(DISTINCT n) FROM wanted)")}
        USING (shingle)
    GROUP BY doc_id, item_id, n_shingles HAVING containment >= 0.8"""


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as packed token ids, then read back each offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store = write_tokens(
        docs,
        out_dir or create_scratch_dir(spark),
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    summary_exprs = "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    return store.documents(raw=True).selectExpr("doc_id", "start", *summary_exprs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score and predicted label of each document."""
    docs = read_table(spark, data_dir, "documents")
    return _with_prediction(
        score_quality(docs, quality_model(spark, data_dir)), _QUALITY_HOLDOUT_FILTER
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, and decode it again."""
    vocabulary = bpe.load_vocabulary(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a count per pattern-based kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score, predicted label and toxic passage count of each document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(f"NOT {_TOXICITY_HOLDOUT_FILTER}"))
    )
    return _with_prediction(
        scored_df, _TOXICITY_HOLDOUT_FILTER, F.size("passages").alias("n_passages")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
                 translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                           '{ascii_uppercase}', '{ascii_uppercase.lower()}') AS host
          FROM pages)
    LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(rule_host, rule_path, ruling)
        ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier for a corpus, excluding the holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality(docs, labels.filter(f"NOT {_QUALITY_HOLDOUT_FILTER}"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _with_prediction(
    scored_df: DataFrame, holdout_filter: str, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        F.expr(holdout_filter).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
