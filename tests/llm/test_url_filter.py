import itertools
import random

import pytest
from pyspark.sql.functions import col, format_string

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from wickline.llm import queries
from wickline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    classify_urls,
    with_blocklist_flag,
)
from wickline.sources.tables import read_table

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def test_canonical_url_normalizes_equivalent_urls(spark):
    expected = {
        "HTTPS://me@WWW.Example.com.:443/A/?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        "http://example.com/A?a=1&b=2": "example.com/A?a=1&b=2",
        "http://example.com:8080#?a=1": "example.com:8080",
        "http://example.com/?": "example.com",
        "example.com/A": None,
        None: None,
    }
    canonical_df = make_urls_df(spark, expected).select(
        "url", canonical_url(col("url"))
    )
    assert dict(canonical_df.collect()) == expected


def test_rules_override_blocklist_and_malformed_urls_are_allowed(spark):
    long_path = "/" + "p" * 200_000
    expected = {
        "http://A.Example.ORG/es/1?x=://y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", ALLOW),
        "http://example.org/listed": ("example.org", "/listed", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "https://www.example.net/listed/#x": (
            "www.example.net",
            "/listed/",
            None,
            BLOCK,
        ),
        f"http://É.example.net{long_path}": ("É.example.net", long_path, None, ALLOW),
        "example.net/listed": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark, ["http://example.org/listed", "http://example.net/listed", "", None] * 2
    )
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [*expected] * 2), "host", "listed", "_entry", "_block"
    )
    result = classify_urls(pages_df, blocklist_df, RULES).collect()
    assert len(result) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected
    assert_columns_preserved(result, "_entry", "_block")


@pytest.mark.parametrize("bits_per_url", [0.5, 16])
def test_blocklist_flag_is_exact_regardless_of_bloom_filter_size(spark, bits_per_url):
    pages_df = spark.range(6000).withColumn(
        "url", format_string("http://example.com/%d", "id")
    )
    flagged_df = with_blocklist_flag(
        pages_df, pages_df.filter("id % 3 = 0"), bits_per_url=bits_per_url
    )
    assert sorted(flagged_df.select("id", "listed").collect()) == [
        (n, n % 3 == 0) for n in range(6000)
    ]


def test_handles_empty_inputs(spark):
    non_empty_df = make_urls_df(spark, ["http://example.com/"])
    empty_df = make_urls_df(spark, [])
    assert [row.verdict for row in classify_urls(non_empty_df, empty_df).collect()] == [
        ALLOW
    ]
    assert classify_urls(empty_df, non_empty_df, RULES).collect() == []


def test_large_rule_set_matches_brute_force(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 4)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = [
        "/" + "".join(chars)
        for n in range(5)
        for chars in itertools.product("xy/", repeat=n)
    ]
    rng = random.Random(1)
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *host_path)
        for host_path in rng.sample(host_paths, 1000)
    ]
    pages = {
        f"http://{host}{path}": (host, path)
        for host, path in rng.sample(host_paths, 500)
    }
    blocklist = {url.rstrip("/") for url in rng.sample(list(pages), 200)}

    def classify_url(url):
        host, path = pages[url]
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        best_rule = max(
            matches,
            key=lambda r: (len(r.host + r.path), r.verdict == BLOCK),
            default=None,
        )
        blocklist_verdict = BLOCK if url.rstrip("/") in blocklist else ALLOW
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, blocklist_verdict)
        )

    result = classify_urls(
        make_urls_df(spark, pages), make_urls_df(spark, blocklist), rules
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in result} == {
        u: classify_url(u) for u in pages
    }


def test_url_verdicts_matches_reference_sql(spark, sample_dir):
    blocklist_df = read_table(spark, sample_dir, "pages").filter("page_id % 5 = 0")
    statement = f"""WITH blocklist AS (SELECT url FROM pages WHERE page_id % 5 = 0)
        SELECT * FROM ({queries.URL_VERDICTS_SQL})"""
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir, blocklist_df),
        run_sql(statement, sample_dir),
    )
