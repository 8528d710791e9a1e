"""Tests for URL filtering rules on synthetic URLs."""

import pyarrow as pa
import pytest

from jamcast.llm import queries, queries_sql
from jamcast.llm.url_filters import apply_url_rules
from tests.llm import corpus
from tests.support import assert_same_rows

CASES = [
    (
        "https://WWW.Example.ORG/es/x?y#z",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://É.com/de/?next=http://x.org/", "É.com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "://" + "a." * 50_000 + "com/fr/",
        "a." * 50_000 + "com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_urls_df(spark, urls):
    return corpus.create_df(spark, [(url,) for url in urls], url=pa.string())


def create_rules_df(spark, rules):
    return corpus.create_df(
        spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string()
    )


def test_parses_urls_and_applies_matching_rules(spark):
    urls_df = corpus.with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in CASES])
    ).selectExpr("*", "1 AS host")
    result_rows = apply_url_rules(urls_df, spark.sql(queries.URL_RULES)).collect()
    assert sorted(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in result_rows],
        key=str,
    ) == sorted(CASES, key=str)
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_handles_edge_case_rules_and_empty_tables(spark):
    urls_df = create_urls_df(spark, ["http://a.net"])
    rules = [("NET", None, "allow"), ("net", None, "block"), ("net", None, "block")]
    rules += [(None, "", "allow"), ("a.net", "", None)]
    assert apply_url_rules(urls_df, create_rules_df(spark, rules)).select(
        "rule", "verdict"
    ).collect() == [("net", "block")]
    assert apply_url_rules(urls_df, create_rules_df(spark, [])).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
    assert (
        apply_url_rules(
            create_urls_df(spark, []), create_rules_df(spark, rules)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(urls_df, create_rules_df(spark, [("net", "/", "deny")]))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_corpus_sql(queries_sql.URL_VERDICTS, sample_dir)
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
