"""Wrappers that apply Hugging Face tokenizers to Arrow text arrays within a Spark task."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterflow.llm.batches import (
    binary_array,
    flat_bytes,
    get_lengths,
    list_array,
    lengths_to_offsets,
)

_WORD_CACHE_SIZE = 450_000
_WORDS_PER_CALL = 512

_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = "It's Two  WORDS,one.\n\tÉté 42... (x)"


class TextEncoder:
    """Encodes whole texts with a Hugging Face tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark gives each task one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit them."""
        encoded = [_encode_text(self.tokenizer, text) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class WordEncoder(TextEncoder):
    """A ``TextEncoder`` for word-level BPE that caches the token ids of each distinct word.

    The tokenizer must drop whitespace, ignore case, split letters from punctuation and mark the
    last token of each word. Words of Latin letters are normalized with a lookup table and passed
    directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("this tokenizer does not mark the ends of words")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._model = Tokenizer(self.tokenizer.model)
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self._spelling = [
            (
                pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))[0][0]
                if char.isalpha()
                else char
            )
            for char in map(chr, range(256))
        ]

        expected = _encode_text(self.tokenizer, _PROBE_TEXT)
        self.tokenizer.add_special_tokens(["\n"])
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)
        if not np.array_equal(self(pa.array([_PROBE_TEXT]))[0], expected):
            raise ValueError("this tokenizer does not encode word by word")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget_rare_words()
        pieces, text_offsets = _split_words(texts)
        piece_dict = pieces.dictionary_encode()
        words = pc.ascii_trim_whitespace(piece_dict.dictionary)
        words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)

        # Dictionary indices follow first occurrence, so cached words keep their indices.
        n_cached = len(self._words)
        word_dict = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = word_dict.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode(self._words[n_cached:])]
        )
        self._uses = np.pad(self._uses, (0, len(self._words) - n_cached))
        self._uses[word_dict.indices[n_cached:].to_numpy()] += 1
        ids_by_piece = self._word_ids.take(word_dict.indices[n_cached:]).take(
            piece_dict.indices
        )
        return (
            ids_by_piece.flatten().to_numpy(),
            lengths_to_offsets(get_lengths(ids_by_piece))[text_offsets],
        )

    def _forget_rare_words(self) -> None:
        most_used = np.argsort(self._uses)[len(self._uses) // 2 :]
        self._words, self._word_ids = self._words.take(most_used), self._word_ids.take(
            most_used
        )
        self._uses = self._uses[most_used]

    def _encode(self, words: pa.Array) -> pa.Array:
        def iter_batches(mask: np.ndarray) -> Iterator[list[str]]:
            selected = words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            return (
                selected[i : i + _WORDS_PER_CALL]
                for i in range(0, len(selected), _WORDS_PER_CALL)
            )

        is_latin = np.asarray(pc.match_substring_regex(words, _LATIN_WORD))
        encoded = [self._word_ids[:0]]
        for batch in iter_batches(~is_latin):
            ids = _encode_text(self.tokenizer, "\n".join([*batch, ""]))
            ends = np.flatnonzero(ids == ids[-1])
            encoded.append(
                list_array(np.delete(ids, ends), np.r_[0, ends - np.arange(len(ends))])
            )
        for batch in iter_batches(is_latin):
            normalized = [
                word if word.isascii() else word.translate(self._spelling)
                for word in batch
            ]
            ids = _encode_text(self._model, normalized)
            encoded.append(
                list_array(ids, np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1])
            )
        positions = np.where(
            is_latin, (~is_latin).sum() + is_latin.cumsum(), (~is_latin).cumsum()
        )
        return pa.concat_arrays(encoded).take(positions - 1)


def _encode_text(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
    options = {"is_pretokenized": isinstance(text, list), "add_special_tokens": False}
    return np.array(tokenizer.encode_batch_fast([text], **options)[0].ids, np.int32)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline, and between a letter and most punctuation.

    Returns the pieces, and the offsets that delimit each text's pieces.
    """
    data = flat_bytes(texts)
    offsets = lengths_to_offsets(get_lengths(texts))
    is_letter = (data | 32) - ord("a") < 26
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:-1] |= is_letter[:-1] & (data[1:] < ord("0"))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )
