"""URL filtering by host and path allow/block rules, using built-in functions and no join.

Each URL expands to a few candidate rule keys, each a host suffix plus a path prefix. Bloom filter
cascades built over all candidate keys in the corpus determine exactly which keys match a rule and
which of those rules block. Pages are classified without a shuffle, so a hot host causes no skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bloom import MAX_FALSE_POSITIVE_RATE, build_cascade
from meterflow.llm.columns import null_to_empty
from meterflow.sinks.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_false_positive_rate: float = MAX_FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence,
    then the longer host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A ``url`` that is null or lacks ``://`` has an empty host and path. A rule with a null path
    matches every path. Rules without a host or a valid verdict are ignored, as are rules whose
    non-empty path has no leading slash and so can never match.
    """
    url = null_to_empty("url")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    # The cascades are exact only for these URLs, so materialize to classify the same rows.
    parsed = materialize(
        pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    )

    valid_rules = materialize(
        rules.select(
            _ascii_lower(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
            "verdict",
        )
        .filter("host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')")
        .filter("verdict IN ('allow', 'block')")
        .withColumn("key", F.concat("host", "path"))
    )
    keys = _build_match_keys(valid_rules)
    candidate_keys = parsed.select(F.explode(keys["key"]).alias("key"))
    rule_cascade = build_cascade(valid_rules, candidate_keys, max_false_positive_rate)
    block_cascade = build_cascade(
        valid_rules.filter("verdict = 'block'"), valid_rules, max_false_positive_rate
    )

    best_match = F.array_max(
        F.filter(keys, lambda candidate: rule_cascade.contains(candidate["key"]))
    )
    rule = F.col("rule")
    verdict = F.when(rule.isNull(), default).when(block_cascade.contains(rule), "block")
    return parsed.withColumn("rule", best_match["key"]).withColumn(
        "verdict", verdict.otherwise("allow")
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _build_match_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys for each host label count and path length in ``rules``, as
    structs that sort by precedence."""
    rule_sizes = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
    )
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes.first()
    )
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    path_prefixes = F.transform(path_lengths, lambda n: F.left("path", n))

    def build_key(host: Column, path: Column) -> Column:
        key = F.concat(host, path)
        return F.struct(F.length(key), F.length(host), key.alias("key"))

    return F.flatten(
        F.transform(
            host_suffixes,
            lambda h: F.transform(path_prefixes, lambda p: build_key(h, p)),
        )
    )
