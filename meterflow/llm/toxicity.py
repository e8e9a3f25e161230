"""Toxic passage detection using maximal-scoring segments over a text's words.

Each word is scored by its toxic vs. clean log-odds, smoothed with a Dirichlet prior; words without
significant evidence get a small penalty. A single linear scan (Ruzzo and Tompa, 1999) finds every
maximal segment. In ``n`` clean words, ``K n exp(-lambda S)`` segments are expected to reach a score
``S`` (Karlin and Altschul, 1990 and 1993). This extreme-value distribution, fitted on clean
examples, gives the individual and combined significance of passages, adjusted for text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    get_lengths,
    map_slices,
    lengths_to_offsets,
    iter_slices,
)
from meterflow.llm.columns import let, shingles, words
from meterflow.llm.examples import sample_labelled_examples
from meterflow.sinks.scratch import materialize

# Each word expands to these terms: its prefixes of these lengths (stems shared by its inflections)
# and the full word with an end-of-word marker.
STEM_LENGTHS = range(3, 9)
_END_OF_WORD = "$"

# Lower log-odds mostly reflect language and topic differences between the classes.
_MIN_LOG_ODDS = 2.5

_N_FOLDS = 5
_N_SIGNATURES = 3
_SLICE_WORDS = 2**18

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})
_VERDICT_SQL = "score double, passages array<struct<start:int, end:int, log_odds:double, e_value:double>>"


class Segment(NamedTuple):
    """A span of words from ``start`` to ``end`` (exclusive) and its total score."""

    start: int
    end: int
    score: float


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence in linear time.

    ``positive_steps`` holds the position of each positive score and the cumulative score before
    and after it.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in positive_steps:
        start, prev_idx = position, len(stack) - 1
        while True:
            # Each entry points to the nearest earlier entry with a lower starting cumulative score.
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            start, _, low, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, position + 1, low, high, prev_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]


class Lexicon(NamedTuple):
    """Toxic terms and their log-odds. A word gets its top term's score, or ``-penalty`` if none.

    Every occurrence adds evidence, but repeats are discounted for burstiness: the ``n``-th
    occurrence in a burst is weighted ``1/n``. A burst ends ``burst`` words after it starts.
    """

    terms: pa.Array
    log_odds: np.ndarray
    penalty: float = 0.02
    burst: int = 64

    def segments(self, texts: pa.ListArray) -> Iterator[list[Segment]]:
        """Yield the maximal-scoring segments of each tokenized text."""
        offsets = lengths_to_offsets(get_lengths(texts))
        encoded = texts.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        scores = self._look_up(encoded.dictionary)
        hits = np.flatnonzero((scores > 0)[word_ids])
        for offset, doc_hits in zip(
            offsets, np.split(hits, np.searchsorted(hits, offsets[1:-1]))
        ):
            matches = zip(
                (doc_hits - offset).tolist(),
                word_ids[doc_hits].tolist(),
                scores[word_ids[doc_hits]].tolist(),
            )
            yield find_maximal_segments(self._gains(matches))

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        full_words = pc.binary_join_element_wise(
            vocabulary.cast(pa.string()), _END_OF_WORD, ""
        )
        forms = [
            full_words,
            *(pc.utf8_slice_codeunits(full_words, 0, n) for n in STEM_LENGTHS),
        ]
        term_idx = (
            pc.index_in(pa.concat_arrays(forms), self.terms).fill_null(-1).to_numpy()
        )
        return np.append(self.log_odds, 0)[term_idx].reshape(len(forms), -1).max(axis=0)

    def _gains(
        self, matches: Iterable[tuple[int, int, float]]
    ) -> Iterator[tuple[int, float, float]]:
        bursts: dict[int, tuple[int, int]] = {}
        total, n_scanned = 0.0, 0
        for position, word_id, score in matches:
            burst_start, count = bursts.get(word_id, (position, 0))
            if position - burst_start > self.burst:
                burst_start, count = position, 0
            bursts[word_id] = burst_start, count + 1
            total_before = total - self.penalty * (position - n_scanned)
            total = total_before + score / (count + 1)
            n_scanned = position + 1
            yield position, total_before, total


class ExtremeValueDistribution(NamedTuple):
    """Null model: ``rate * exp(-decay * S)`` segments per clean word score at least ``S``."""

    rate: float
    decay: float

    def e_value(self, score: float, n_words: int) -> float:
        """Return the expected number of segments reaching ``score`` in ``n_words`` clean words."""
        return self.rate * n_words * math.exp(-self.decay * score)

    def surprise(self, scores: Iterable[float], n_words: int) -> float:
        """Return the surprisal (negative log p-value) of the top segments under the null model."""
        max_surprisal = total = 0.0
        for rank, score in enumerate(sorted(scores, reverse=True), 1):
            normalized = self.decay * score - math.log(self.rate * n_words)
            total += normalized
            if rank == 1:
                max_surprisal = (
                    normalized
                    if normalized > 30
                    else -math.log(-math.expm1(-math.exp(-normalized)))
                )
            elif normalized > 0 and total > rank:
                log_factorials = math.lgamma(rank + 1) + math.lgamma(rank)
                max_surprisal = max(
                    max_surprisal, total - (rank - 1) * math.log(total) + log_factorials
                )
        return max_surprisal


class CalibrationCurve(NamedTuple):
    """Maps surprisal to a toxicity probability. ``floor`` covers toxicity the lexicon misses."""

    floor: float
    midpoint: float
    slope: float

    def chance(self, surprisal: np.ndarray | float) -> np.ndarray | float:
        sigmoid = (1 + np.tanh(self.slope * (np.log1p(surprisal) - self.midpoint))) / 2
        return self.floor + (1 - self.floor) * sigmoid


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of its segment scores, and a calibration curve."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: CalibrationCurve

    def judge(self, texts: pa.ListArray, max_e_value: float) -> pa.Array:
        """Return the toxicity score and significant passages of each tokenized text."""
        results = []
        for n_words, segments in zip(
            get_lengths(texts).tolist(), self.lexicon.segments(texts)
        ):
            surprisal = self.law.surprise(
                (segment.score for segment in segments), n_words
            )
            score = self.curve.chance(surprisal)
            passages = [
                (*segment, self.law.e_value(segment.score, n_words))
                for segment in segments
            ]
            results.append(
                (score, [passage for passage in passages if passage[-1] <= max_e_value])
            )
        return pa.array(results, _RESULT_TYPE)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``passages`` for every row, without a shuffle.

    Passages are all segments with an E-value of at most ``max_e_value``, given as end-exclusive
    offsets into ``columns.words``. Null and empty texts get no passages and the minimum score.
    """
    result = map_slices(
        words(),
        _VERDICT_SQL,
        lambda: lambda texts: model.judge(texts, max_e_value),
        _SLICE_WORDS,
    )
    return docs.select("doc_id", result.alias("verdict")).select("doc_id", "verdict.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_terms: int = 50_000,
    prior: float = 2.0,
    min_evidence: float = 7.0,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels.toxic`` using at most ``max_examples`` documents.

    The lexicon keeps the top ``max_terms`` terms with a log-likelihood ratio of at least
    ``min_evidence``. ``prior`` is the Dirichlet pseudo-count per term. Calibration uses out-of-fold
    scores. With no training examples, the model classifies no text as toxic.
    """
    examples = _assign_weights_and_folds(
        materialize(sample_labelled_examples(docs, labels, "toxic", max_examples))
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples, max_terms, prior, min_evidence)
    out_of_fold = _score_out_of_fold(examples, fold_lexicons)
    label, weight, n_words = (
        out_of_fold[name].to_numpy() for name in ("label", "weight", "n_words")
    )
    scores = out_of_fold["scores"].to_pylist()

    # One pseudo-segment of score 1 keeps the distribution defined and agrees with true log-odds.
    clean_weight = weight * (1 - label)
    n_segments = 1 + clean_weight @ np.array([len(doc_scores) for doc_scores in scores])
    total_score = 1 + clean_weight @ np.array(
        [sum(doc_scores) for doc_scores in scores]
    )
    null_dist = ExtremeValueDistribution(
        n_segments / (1 + clean_weight @ n_words), n_segments / total_score
    )

    surprisal = np.array(
        [null_dist.surprise(*example) for example in zip(scores, n_words)]
    )
    return ToxicityModel(
        lexicon, null_dist, _fit_calibration_curve(surprisal, label, weight)
    )


def _assign_weights_and_folds(examples: DataFrame) -> DataFrame:
    """Add ``weight`` and ``fold``. MinHash near-duplicates together count as one example."""

    def min_hash(doc_shingles: Column, seed: int) -> Column:
        hashes = F.transform(
            doc_shingles, lambda shingle: F.xxhash64(F.lit(seed), shingle)
        )
        return F.xxhash64(F.array_min(hashes), "label")

    seeds = range(_N_SIGNATURES)
    signatures_col = let(
        shingles("text", 5), lambda col: F.array(*(min_hash(col, s) for s in seeds))
    )
    table = examples.select("doc_id", signatures_col.alias("signatures")).toArrow()
    signatures = table["signatures"].combine_chunks().flatten().to_numpy()
    _, bucket_idx, bucket_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    weights = {
        "doc_id": table["doc_id"],
        "weight": 1 / bucket_sizes[bucket_idx].reshape(-1, _N_SIGNATURES).max(axis=1),
        "fold": signatures[::_N_SIGNATURES] % _N_FOLDS,
    }
    weights_df = examples.sparkSession.createDataFrame(pa.table(weights))
    return examples.join(F.broadcast(weights_df), "doc_id")


def _fit_lexicons(
    examples: DataFrame, max_terms: int, prior: float, min_evidence: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all examples."""
    holdouts = range(_N_FOLDS + 1)
    class_exprs = {"toxic": "label", "clean": "1 - label"}
    count_cols = {
        f"{class_name}{holdout}": F.expr(
            f"if(fold = {holdout}, 0, weight * ({class_expr}))"
        )
        for class_name, class_expr in class_exprs.items()
        for holdout in holdouts
    }
    sums = [F.sum(name).alias(name) for name in count_cols]
    doc_words = examples.withColumns(count_cols).select(
        *count_cols, F.explode(F.array_distinct(words())).alias("word")
    )
    word_counts = materialize(
        doc_words.groupBy(F.concat("word", F.lit(_END_OF_WORD)).alias("word")).agg(
            *sums
        )
    )
    totals = word_counts.agg(*sums).fillna(0).first()
    forms = F.array_distinct(
        F.array("word", *(F.left("word", F.lit(n)) for n in STEM_LENGTHS))
    )
    term_counts = (
        word_counts.select(F.explode(forms).alias("term"), *count_cols)
        .groupBy("term")
        .agg(*sums)
    )

    def score_terms(holdout: int) -> tuple[Column, Column]:
        toxic = F.col(f"toxic{holdout}")
        clean = F.col(f"clean{holdout}")
        total_toxic = totals[f"toxic{holdout}"] + 1
        total_clean = totals[f"clean{holdout}"] + 1
        base_rate = total_toxic / (total_toxic + total_clean)
        log_odds = F.log(
            (toxic / base_rate + prior) / (clean / (1 - base_rate) + prior)
        )
        evidence = sum(
            F.when(
                count > 0, count * F.log(count / (toxic + clean) / expected)
            ).otherwise(0)
            for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        is_significant = (log_odds > _MIN_LOG_ODDS) & (evidence >= min_evidence)
        return F.when(is_significant, evidence), F.when(
            is_significant, F.round(log_odds, 6)
        ).otherwise(0)

    evidence, log_odds = zip(*map(score_terms, holdouts))
    scored_terms = term_counts.select(
        "term",
        F.greatest(*evidence).alias("evidence"),
        F.array(*log_odds).alias("log_odds"),
    )
    table = (
        scored_terms.dropna()
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = table["term"].combine_chunks().cast(pa.string())
    scores_by_holdout = (
        table["log_odds"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(holdouts))
        .T
    )
    return [
        Lexicon(terms.filter(scores > 0), scores[scores > 0])
        for scores in scores_by_holdout
    ]


def _score_out_of_fold(examples: DataFrame, fold_lexicons: list[Lexicon]) -> pa.Table:
    """Compute each example's segment scores using the lexicon fitted with its fold held out."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(get_lengths(batch["words"]), _SLICE_WORDS):
                for fold in batch[row_slice]["fold"].unique().to_pylist():
                    fold_batch = batch[row_slice].filter(
                        pc.equal(batch[row_slice]["fold"], fold)
                    )
                    segments_by_doc = fold_lexicons[fold].segments(fold_batch["words"])
                    scores = [
                        [segment.score for segment in segments]
                        for segments in segments_by_doc
                    ]
                    yield (
                        fold_batch.select(["doc_id", "label", "weight"])
                        .append_column(
                            "n_words", pa.array(get_lengths(fold_batch["words"]))
                        )
                        .append_column(
                            "scores", pa.array(scores, pa.list_(pa.float64()))
                        )
                    )

    schema = "doc_id bigint, label double, weight double, n_words bigint, scores array<double>"
    tokenized = examples.select(
        "doc_id", "label", "weight", "fold", words().alias("words")
    )
    return tokenized.mapInArrow(score_batches, schema).toArrow().sort_by("doc_id")


def _fit_calibration_curve(
    surprisal: np.ndarray, label: np.ndarray, weight: np.ndarray
) -> CalibrationCurve:
    """Grid-search the maximum-likelihood curve, adding one clean and one toxic pseudo-example."""
    bins, bin_idx = np.unique(
        np.log1p(np.append(surprisal, [2, 20])).round(2), return_inverse=True
    )
    toxic_counts = np.bincount(bin_idx, np.append(weight * label, [0, 1]))
    clean_counts = np.bincount(bin_idx, np.append(weight * (1 - label), [1, 0]))

    def log_likelihood(curve: CalibrationCurve) -> float:
        probability = curve.chance(np.expm1(bins)).clip(max=1 - 1e-4)
        return toxic_counts @ np.log(probability) + clean_counts @ np.log1p(
            -probability
        )

    floors = np.geomspace(1e-4, 0.2, 8).tolist()
    midpoints = np.arange(0.2, 6, 0.05).tolist()
    return max(
        map(CalibrationCurve._make, product(floors, midpoints, (1, 1.5, 2, 3, 4))),
        key=log_likelihood,
    )
