"""Document fingerprints made of closed syncmers, with built-in functions only.

A k-mer, here ``k`` bytes of UTF-8, is a closed syncmer if the least of its substrings of ``s``
bytes, by their hash, is its first or its last (Edgar, 2021). That depends on the k-mer alone, so a
passage has the same anchors in whatever text it stands. About 2 in ``k - s + 1`` k-mers are chosen,
at least one in every ``k - s``, so texts that share ``2k - s - 1`` bytes share an anchor.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.columns import index_range, let, utf8_bytes

KMER_BYTES = 20
SMER_BYTES = 5

_MAX_INT = 2**31 - 1


def anchors(
    text: Column | str = "text", k: int = KMER_BYTES, s: int = SMER_BYTES
) -> Column:
    """A struct of the ascending ``positions`` of a text's closed syncmers, and their ``hashes``.

    Of equal least substrings the first counts. A text too short to have a syncmer, also a null or
    empty one, is its own single anchor.
    """
    if not 0 < s < k:
        raise ValueError("the inner substrings must be shorter than the k-mers")

    def both(positions: Column, hashes: Column) -> Column:
        return F.struct(positions.alias("positions"), hashes.alias("hashes"))

    def of_bytes(data: Column) -> Column:
        def describe(starts: Column) -> Column:
            hashes = F.transform(
                starts, lambda at: F.hash(F.substring(data, at + 1, F.lit(k)))
            )
            whole = both(F.array(F.lit(0)), F.array(F.hash(data)))
            return F.when(F.size(starts) > 0, both(starts, hashes)).otherwise(whole)

        places = F.sequence(F.lit(1), F.greatest(F.length(data) - s + 1, F.lit(1)))
        inner = F.transform(places, lambda at: F.hash(F.substring(data, at, F.lit(s))))
        return let(let(inner, lambda keys: _syncmer_starts(keys, k - s)), describe)

    return let(utf8_bytes(text), of_bytes)


def _syncmer_starts(keys: Column, reach: int) -> Column:
    """Where the runs of ``reach + 1`` keys start that have their least first or last.

    Such a key also beats the whole next, or previous, block of half a run. Of two neighbouring
    blocks only one can hold any, and a single comparison rules out most of its keys.
    """
    size = (reach + 1) // 2

    def key_at(first: Column, offset: int) -> Column:
        return F.get(keys, first + offset if offset else first)

    def least(first: Column, offsets: Iterable[int]) -> Column:
        chosen = [key_at(first, offset) for offset in offsets]
        return F.least(*chosen, *[F.lit(_MAX_INT)] * (2 - len(chosen)))

    def starts(first: Column, rival: Column, opens: bool) -> Column:
        blocks = range(size), range(size, 2 * size)
        (own, beaten), beats = (
            (blocks, operator.le) if opens else (blocks[::-1], operator.lt)
        )
        found = []
        for at in own:
            run = range(at, at + reach + 1) if opens else range(at - reach, at + 1)
            key = key_at(first, at)
            others = sorted({*run} - {at, *beaten})
            wins = beats(key, rival) & beats(key, least(first, others))
            found.append(F.call_function("if", wins, first + run.start, F.lit(-1)))
        return F.array(*found)

    def from_lows(lows: Column) -> Column:
        def of_two_blocks(first: Column, rival: Column) -> Column:
            opens = F.get(lows, (first / size).cast("int") + 1) == rival
            choices = (starts(first, rival, opens=choice) for choice in (True, False))
            return F.call_function("if", opens, *choices)

        rivals = F.zip_with(
            lows, F.slice(lows, 2, F.size(lows)), lambda a, b: F.greatest(a, b)
        )
        return F.flatten(F.zip_with(firsts, rivals, of_two_blocks))

    firsts = index_range(F.size(keys), size)
    found = let(F.transform(firsts, lambda first: least(first, range(size))), from_lows)
    last = F.size(keys) - 1 - reach
    return F.sort_array(
        F.filter(F.array_remove(found, -1), lambda at: at.between(0, last))
    )


def serialize_anchors(own: Column) -> Column:
    """The positions of some anchors, a semicolon and their hashes, as numbers parted by blanks."""
    lists = (own[name].cast("array<string>") for name in ("positions", "hashes"))
    return F.concat_ws(";", *(F.array_join(numbers, " ") for numbers in lists))


def jaccard_similarity(own: Column, other: Column) -> Column:
    """The Jaccard similarity of two texts' anchors, wherever they stand: 1 for equal texts."""
    both = F.size(F.array_intersect(own["hashes"], other["hashes"]))
    return both / F.size(F.array_union(own["hashes"], other["hashes"]))


def shared_passages(own: Column, other: Column, k: int = KMER_BYTES) -> Column:
    """Where the anchors of two texts agree: ``start``, ``other_start`` and ``length`` in bytes.

    Every occurrence of an anchor matches every one in the other text, and matches at the same shift
    whose k-mers touch form a passage. All passages are given, so a repeated line gives one for each
    pair of its places. Two equal texts without a syncmer give one passage of length ``k``.

    Only the first and last match of each passage are ever formed, so the work follows the number of
    passages and not that of the matches.
    """

    def passage(first: Column, last: Column) -> Column:
        return F.struct(
            _unpack_low(first).alias("start"),
            (_unpack_low(first) + _unpack_high(first)).cast("int").alias("other_start"),
            (last - first + k).cast("int").alias("length"),
        )

    def of_anchors(both: Column) -> Column:
        def of_groups(groups: Column) -> Column:
            firsts, lasts = (_passage_endpoints(both, groups, step) for step in (-1, 1))
            return F.sort_array(F.zip_with(firsts, lasts, passage))

        return let(_shared_anchors(both), of_groups)

    # The anchors of both texts in one list, parted by a null at the index ``border``.
    lists = (
        F.concat(own[name], F.array(F.lit(None)), other[name]).alias(name)
        for name in ("positions", "hashes")
    )
    return let(F.struct(*lists, F.size(own["hashes"]).alias("border")), of_anchors)


def _shared_anchors(both: Column) -> Column:
    """For each hash that both texts have, the ascending indexes of all its occurrences."""

    def of_sorted(entries: Column) -> Column:
        def groups(ties: Column) -> Column:
            def edges(step: int) -> Column:
                return F.filter(
                    ties, lambda at, n: ~F.get(ties, n + step).eqNullSafe(at + step)
                )

            def group(first: Column, last: Column) -> Column:
                return F.transform(
                    F.slice(entries, first + 1, last - first + 2), _unpack_low
                )

            return F.zip_with(edges(-1), edges(1), group)

        def ties_with_next(at: Column) -> Column:
            return _unpack_high(F.get(entries, at)) == _unpack_high(
                F.get(entries, at + 1)
            )

        return let(F.filter(index_range(F.size(entries)), ties_with_next), groups)

    found = let(F.sort_array(F.transform(both["hashes"], _pack_pair)), of_sorted)
    return F.filter(
        found, lambda own: both["border"].between(own[0], F.element_at(own, -1))
    )


def _passage_endpoints(both: Column, groups: Column, step: int) -> Column:
    """Shift and position, sorted, of the matches that do not go on to the anchor ``step`` away.

    A passage has the same anchors in both texts, so these are the matches whose two neighbours
    differ in hash or distance. Occurrences with the same neighbour are handled together.
    """

    def position(at: Column) -> Column:
        return F.get(both["positions"], at)

    def neighbour(at: Column) -> Column:
        distance = F.abs(position(at + step) - position(at))
        # The end of a text gets a value that nothing else has.
        return F.coalesce(
            _pack_pair(F.get(both["hashes"], at + step), distance), -1 - at
        )

    def forks(group: Column) -> Column:
        rest = F.slice(group, 2, F.size(group))
        return F.exists(rest, lambda at: neighbour(at) != neighbour(group[0]))

    def ends(group: Column) -> Column:
        ours = F.filter(group, lambda at: at < both["border"])

        def beside(key: Column) -> Column:
            alike = F.transform(
                F.filter(ours, lambda at: neighbour(at) == key), position
            )
            unlike = F.filter(
                group, lambda at: (at > both["border"]) & (neighbour(at) != key)
            )

            def matches(start: Column, theirs: Column) -> Column:
                return F.transform(
                    theirs, lambda at: _pack_pair(position(at) - start, start)
                )

            return F.flatten(
                let(unlike, lambda own: F.transform(alike, lambda a: matches(a, own)))
            )

        return F.flatten(
            F.transform(F.array_distinct(F.transform(ours, neighbour)), beside)
        )

    return F.sort_array(F.flatten(F.transform(F.filter(groups, forks), ends)))


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """``doc_id``, ``anchors`` and their text, ``fingerprint``, of every row, without a shuffle."""
    anchored = docs.select("doc_id", anchors("text", k, s).alias("anchors"))
    return anchored.withColumn("fingerprint", serialize_anchors(F.col("anchors")))


def _pack_pair(high: Column, low: Column) -> Column:
    """Two integers, the second not negative, in one long that sorts as they do."""
    return F.shiftleft(high.cast("bigint"), 32).bitwiseOR(low.cast("bigint"))


def _unpack_high(pair: Column) -> Column:
    return F.shiftright(pair, 32)


def _unpack_low(pair: Column) -> Column:
    return pair.bitwiseAND(_MAX_INT).cast("int")
