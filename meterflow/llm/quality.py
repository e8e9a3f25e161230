"""A weighted k-nearest-neighbours classifier for document quality.

Texts are embedded with latent semantic analysis: their TF-IDF vectors are projected onto the top
singular vectors of the labelled examples. There are three equally weighted feature groups: words,
character-class trigrams and word repeat distances. These detect low-quality text by its vocabulary,
typography or repetition, in any language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from meterflow.llm.batches import (
    binary_array,
    flat_bytes,
    get_lengths,
    map_slices,
    lengths_to_offsets,
)
from meterflow.llm.columns import utf8_bytes
from meterflow.llm.examples import sample_labelled_examples

MIN_SCORE = 0.3

# Bytes outside these classes are treated as symbols. Non-ASCII bytes count as lower-case letters.
_BYTE_CLASSES = (
    b" \t\v\f",
    b"\r\n",
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, c in enumerate(_BYTE_CLASSES) if byte in c), len(_BYTE_CLASSES))
        for byte in range(256)
    ],
    np.int16,
)
_FEATURE_GROUP_SIZES = _N_WORDS, _N_TRIGRAMS, _N_DISTANCES = 1024, 8**3, 16
_N_TERMS = sum(_FEATURE_GROUP_SIZES)

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9
_POWER_ITERATIONS = 5
# Keeps the components well defined when the training matrix is rank-deficient.
_RIDGE_PENALTY = 1e-3


class QualityModel(NamedTuple):
    """IDF weights, LSA components, labelled unit embeddings and k-NN voting parameters."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector for an empty text."""
        return _l2_normalize(
            _apply_idf_weights(compute_term_frequencies(texts), self.rarity) @ self.axes
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's nearest neighbours.

        Weights are a power of the cosine similarity, and ties with the k-th neighbour are included.
        Falls back to the mean of all labels if no neighbour has positive similarity, and to 0.5 if
        there are no labels.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        k = min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(kth_similarity - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = (
            similarities[rows, neighbours] / similarities.max(axis=1)[rows]
        ) ** self.sharpness
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbours], len(vectors)
        )
        prior = np.full(len(vectors), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=prior, where=total_weight > 0
        ).round(9)

    def score(self, texts: pa.Array) -> pa.Array:
        """Score texts from 0 to 1, in blocks to bound the memory used by the similarity matrix."""
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return pa.array(
            np.concatenate([self.vote(self.embed(block)) for block in blocks])
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    n_dimensions: int = 64,
    n_neighbours: int = 15,
    sharpness: float = 16.0,
) -> QualityModel:
    """Fit a model to ``labels.quality`` using at most ``max_examples`` documents.

    The limit also caps the size of the broadcast model, which is 5 MB with the defaults.
    """
    term_freqs = map_slices(
        utf8_bytes(), "binary", lambda: _pack_term_frequencies, limit=2**17
    )
    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    table = examples.select("label", term_freqs.alias("terms")).toArrow()
    batches = table.to_batches(4 * _BLOCK_ROWS) or [pa.record_batch([[b""]], ["terms"])]
    blocks = [
        flat_bytes(batch["terms"]).view(np.float16).reshape(-1, _N_TERMS)
        for batch in batches
    ]
    idf = 1 + np.log(
        (1 + len(table)) / (1 + sum((block > 0).sum(axis=0) for block in blocks))
    )

    def iter_tfidf() -> Iterator[np.ndarray]:
        return (_apply_idf_weights(block, idf) for block in blocks)

    # Subspace iteration avoids materialising the full TF-IDF matrix or its Gram matrix.
    components = np.random.default_rng(0).normal(size=(_N_TERMS, n_dimensions))
    for _ in range(_POWER_ITERATIONS):
        components, _ = np.linalg.qr(
            _RIDGE_PENALTY * components
            + sum(x.T @ (x @ components) for x in iter_tfidf())
        )
    vectors = np.vstack([_l2_normalize(x @ components) for x in iter_tfidf()])
    return QualityModel(
        idf, components, vectors, table["label"].to_numpy(), n_neighbours, sharpness
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that a text is high quality. Null or empty texts get the mean label."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    return map_slices(
        utf8_bytes(text), "double", lambda: QualityModel(*broadcast_model.value).score
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, with no shuffle. Equal texts get equal scores."""
    return docs.select("doc_id", quality_score(docs.sparkSession, model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of square-root-scaled term counts."""
    lengths = get_lengths(texts)
    # Pad each text with two spaces so that words and trigrams don't cross text boundaries.
    data = np.insert(
        flat_bytes(texts), np.repeat(lengths_to_offsets(lengths)[1:], 2), ord(" ")
    )
    row_ids = np.repeat(np.arange(len(texts)), lengths + 2)
    classes = _BYTE_TO_CLASS[data]

    trigrams = classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:]
    in_word = classes > 1
    trigram_mask = in_word[:-2]

    word_starts = np.flatnonzero(in_word & ~np.roll(in_word, 1))
    word_hashes = _hash_words(data, in_word, word_starts)
    word_row_ids = row_ids[word_starts]
    feature_groups = (
        (word_row_ids, (word_hashes >> 8) % _N_WORDS),
        (row_ids[:-2][trigram_mask], trigrams[trigram_mask]),
        (word_row_ids, _bucket_repeat_distances(word_hashes, word_row_ids)),
    )
    counts = [
        np.bincount(rows * size + terms, minlength=len(texts) * size).reshape(-1, size)
        for (rows, terms), size in zip(feature_groups, _FEATURE_GROUP_SIZES)
    ]
    return np.sqrt(np.hstack(counts)).astype(np.float16)


def _hash_words(
    data: np.ndarray, in_word: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its byte bigrams."""
    word_bytes = data.astype(np.uint32) * in_word
    hashes = (
        (word_bytes << 8 | np.roll(word_bytes, -1)) * in_word * np.uint32(0x9E3779B1)
    )
    return np.add.reduceat(
        (hashes ^ hashes >> 15) * np.uint32(0x85EBCA77), starts, dtype=np.uint32
    )


def _bucket_repeat_distances(
    word_hashes: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence in the text.

    First occurrences go to bucket 0.
    """
    order = np.sort(
        word_hashes.astype(np.int64) << 31 | np.arange(len(word_hashes))
    ) & (2**31 - 1)
    prev_idx, curr_idx = order[:-1], order[1:]
    is_repeat = (word_hashes[prev_idx] == word_hashes[curr_idx]) & (
        row_ids[prev_idx] == row_ids[curr_idx]
    )
    distances = np.zeros(len(word_hashes))
    distances[curr_idx[is_repeat]] = (curr_idx - prev_idx)[is_repeat]
    return np.minimum(np.frexp(distances)[1], _N_DISTANCES - 1)


def _pack_term_frequencies(texts: pa.Array) -> pa.Array:
    rows = compute_term_frequencies(texts)
    return binary_array(
        rows.view(np.uint8).ravel(), np.arange(len(rows) + 1) * rows[0].nbytes
    )


def _apply_idf_weights(term_freqs: np.ndarray, idf: np.ndarray) -> np.ndarray:
    feature_groups = np.split(
        term_freqs * idf, np.cumsum(_FEATURE_GROUP_SIZES)[:-1], axis=1
    )
    return np.hstack([_l2_normalize(group) for group in feature_groups])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)
