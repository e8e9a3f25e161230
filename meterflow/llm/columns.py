"""Column expressions for texts, words and shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def text_hash(text: Column | str = "text") -> Column:
    """Hash a text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(null_to_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array, which is empty if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        empty_array
    )


def words(text: Column | str = "text") -> Column:
    """Split a text into lowercase words, defined as runs of letters and digits."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0)


def shingles(text: Column | str, length: int) -> Column:
    """Return all shingles (word n-grams) of ``length`` words, in order.

    A shorter text gives a single shingle, and a text without words gives an empty array.
    """

    def build_shingles(tokens: Column) -> Column:
        n_words = F.size(tokens)
        starts = index_range(
            F.greatest(n_words - length + 1, F.least(n_words, F.lit(1)))
        )
        return F.transform(
            starts,
            lambda pos: F.concat_ws(
                " ", *(F.get(tokens, pos + i) for i in range(length))
            ),
        )

    return let(words(text), build_shingles)
