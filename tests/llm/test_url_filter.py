"""All URLs here are synthetic test data."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.bloom import build_cascade, might_contain
from meterflow.llm.url_filter import classify_urls
from meterflow.operators.skew import BROADCAST_BYTES_KEY
from tests.builders import collect_sorted
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import sort_rows, read_stored_rows, table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "://",
    "x:///es/",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://WWW.Example.ORG/es/a#b",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://É.org/\n",
    "http://org/",
    "http://example.org/en/1",
    "http://example.org/en/",
    "a?b://example.com/de/x://y",
    "http://" + "a." * 20_000 + "example.com/de/" + "b" * 50_000,
)


def brute_force_url_filter(
    pages: list[tuple], rules: list[tuple], default: str = "allow"
) -> list[tuple]:
    def classify(url: str | None) -> tuple:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=(default, None))
        return host, path, rule, verdict

    return sort_rows((page_id, *classify(url)) for page_id, url in pages)


def test_bloom_cascade_is_exact_despite_high_false_positive_rate(spark):
    universe = spark.range(40_000).selectExpr(
        "id % 20000 AS id", "string(id % 20000) AS key"
    )
    cascade = build_cascade(universe.filter("id % 7 = 0"), universe, max_false_rate=0.1)
    assert len(cascade.levels) > 3
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("id % 7 = 0")
    ).isEmpty()


def test_bloom_cascade_exceeding_broadcast_limit_raises(spark, configure):
    configure(BROADCAST_BYTES_KEY, 100)
    keys = spark.range(1000).toDF("key")
    with pytest.raises(ValueError, match=BROADCAST_BYTES_KEY):
        build_cascade(keys, keys)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(100_000).selectExpr(
        "id < 5000 AS member", "xxhash64(id) AS hash"
    )
    matched_df = hashes.filter(
        might_contain(hashes.filter("member").select("hash"), F.col("hash"))
    )
    (_, n_false_positives), (_, n_true_positives) = collect_sorted(
        matched_df.groupBy("member").count()
    )
    assert n_true_positives == 5000 and n_false_positives < 950


def test_classifies_edge_case_urls_without_python_udfs_joins_or_shuffles(spark):
    pages = [*enumerate(EDGE_CASE_URLS), *[(None, "http://a.org/")] * 2]
    conflicting_columns = dict.fromkeys(
        ("host", "path", "key", "rule", "verdict"), F.lit("x")
    )
    invalid_rules = [
        (None, "/", "block"),
        ("org", "/es/"),
        ("org", "x", "block"),
        ("", "", "block"),
    ]
    rules = table(
        spark, RULES, [*queries.URL_RULES, *invalid_rules, ("ORG", None, "block")]
    )
    classified_df = classify_urls(
        table(spark, PAGES, pages).withColumns(conflicting_columns), rules
    )
    assert collect_sorted(classified_df) == brute_force_url_filter(
        pages, [*queries.URL_RULES, ("org", "", "block")]
    )
    assert not re.search("Python|Arrow|Join|Exchange", get_physical_plan(classified_df))


def test_nested_and_tied_rules_match_brute_force(spark):
    rng = Random(0)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_parts)))
        return f"{host}.test", "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_parts))
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages = [(n, "http://" + "".join(random_host_and_path(5))) for n in range(3000)]
    classified_df = classify_urls(
        table(spark, PAGES, pages), table(spark, RULES, rules), "block", 0.2
    )
    assert collect_sorted(classified_df) == brute_force_url_filter(
        pages, rules, "block"
    )


@pytest.mark.parametrize(
    ("pages", "rules"), [([], queries.URL_RULES), ([(1, "a://b/")], [])]
)
def test_handles_empty_input(spark, pages, rules):
    classified_df = classify_urls(
        table(spark, PAGES, pages), table(spark, RULES, rules)
    )
    assert collect_sorted(classified_df) == brute_force_url_filter(pages, rules)


def test_sample_pages_match_brute_force(spark, sample_dir):
    expected = brute_force_url_filter(
        read_stored_rows(sample_dir, "pages", "page_id", "url"), queries.URL_RULES
    )
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert collect_sorted(classified_df) == expected
    assert_same_rows(classified_df, run_sql(queries.URL_VERDICTS_SQL, sample_dir))
