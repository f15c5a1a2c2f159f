"""Tests for URL classification and the Bloom filter it uses."""

import re

import pytest
from pyspark.sql.functions import col, count_if

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import pages
from trialmetry.llm import queries
from trialmetry.llm.bloom import BloomFilter
from trialmetry.llm.url_filter import canonical_url, classify_urls, create_rules_df
from trialmetry.sources.local import create_local_dataframe

# All URLs are synthetic test data.
EXPECTED_VERDICTS = {
    "http://A.Example.NET/en/x?q=1": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "x://É.example.com/de/\n://a": (
        "É.example.com",
        "/de/\n://a",
        "example.com/de/",
        "block",
    ),
    "://a.org/fr/"
    + "x/" * 50_000: ("a.org", "/fr/" + "x/" * 50_000, "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    classified_df = queries.url_filter(spark, sample_dir)
    assert_matches_sql(classified_df, sample_dir, queries.URL_FILTER_SQL)
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_classifies_edge_case_urls_with_null_and_duplicate_ids(spark):
    rows = [
        (page_id, url, None) for url in EXPECTED_VERDICTS for page_id in (1, 1, None)
    ]
    classified_df = classify_urls(
        pages(spark, rows), create_rules_df(spark, queries.URL_RULES)
    )
    assert_rows_equal(
        classified_df.drop("canonical_url"),
        [(page_id, *EXPECTED_VERDICTS[url]) for page_id, url, _ in rows],
    )


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [("allow", "A.org", None), ("block", "a.org", ""), ("allow", "org", "/x")]
    rules += [
        ("block", None, "/"),
        ("maybe", "com", "/"),
        (None, "com", "/"),
        ("block", "", ""),
    ]
    rules_df = create_local_dataframe(
        spark, rules, "verdict string, host string, path string"
    )
    rows = [
        (1, "http://a.org/x", None),
        (2, "http://b.org/xy", None),
        (3, "http://a.com/", None),
    ]
    classified_df = classify_urls(pages(spark, rows), rules_df).select(
        "page_id", "rule", "verdict"
    )
    assert_rows_equal(
        classified_df,
        [(1, "a.org", "block"), (2, "org/x", "allow"), (3, None, "allow")],
    )


def test_equivalent_urls_share_canonical_url(spark):
    urls = [
        "https://u@WWW.a.org:443//p/?b=2&utm_source=x&a=1#f",
        "http://a.org./p?a=1&&b=2",
    ]
    canonical_df = create_local_dataframe(spark, zip(urls), "url string").select(
        canonical_url()
    )
    assert_rows_equal(canonical_df, [("a.org/p?a=1&b=2",)] * 2)


@pytest.mark.parametrize("bits_per_entry", [0.5, 16])
def test_exact_join_removes_bloom_false_positives(spark, large_tables, bits_per_entry):
    blocklist_df = create_local_dataframe(
        spark, [(f"http://s.io/{n}/",) for n in range(0, 6_000, 3)], "url string"
    )
    rows = [(n, f"https://www.s.io/{n}?utm_medium=mail", None) for n in range(3_000)]
    rows += [(n, f"http://s.net/{n}", None) for n in range(3_000, 4_500)]
    rules_df = create_rules_df(
        spark, [("block", "net", "/"), ("allow", "s.io", "/2997")]
    )
    classified_df = classify_urls(
        pages(spark, rows), rules_df, blocklist_df, bits_per_entry
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("page_id")
    assert_rows_equal(blocked_df, zip([*range(0, 2_997, 3), *range(3_000, 4_500)]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probes_df = spark.range(105_000).withColumn("entry", col("id").cast("string"))
    hits_df = BloomFilter.of(probes_df.filter("id < 5000"), "entry").possible_hits(
        probes_df
    )
    true_positives, false_positives = hits_df.agg(
        count_if(hits_df.id < 5_000), count_if(hits_df.id >= 5_000)
    ).first()
    assert true_positives == 5_000 and 0 < false_positives < 300


def test_handles_empty_pages_or_rules(spark):
    assert_rows_equal(
        classify_urls(pages(spark, []), create_rules_df(spark, queries.URL_RULES)), []
    )
    classified_df = classify_urls(
        pages(spark, [(1, "http://a.net/", None)]), create_rules_df(spark, [])
    )
    assert_rows_equal(classified_df, [(1, "a.net", "/", None, "allow", "a.net")])
