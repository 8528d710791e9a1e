"""Tests for quality metrics against known values and reference SQL, and the likelihood ratio on held-out labels."""

import math

import pyarrow as pa
import pytest

from jamcast.llm import queries, queries_sql
from jamcast.llm.quality import (
    LikelihoodRatio,
    assess_quality,
    drop_low_quality,
    fit_likelihood_ratio,
    filter_trusted_documents,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import assert_same_rows, get_executed_plan

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = LikelihoodRatio((0,))


def test_metrics_match_expected_values(spark):
    letters = list("abcdefghi")
    filler = [chr(0x4E00 + offset) for offset in range(42)]
    cases = [
        (None, 0, 0, 0, 0, 0, True),
        (" \t\n\n", 0, 0, 0, 0, 0, True),
        ("é😀 x\v#*$%&|<>!", 2, 13, 8, 0, 0, True),
        ("a b\n \na b\n \na b \na b", 8, 8, 0, 2, 0, True),
        ("x " * 8, 8, 8, 0, 0, 0, True),
        ("x " * 9, 9, 9, 0, 0, 9, True),
        (filler[:19], 19, 19, 0, 0, 0, True),
        (filler[:20], 20, 20, 0, 0, 0, False),
        (letters + filler + letters, 60, 60, 0, 0, 18, False),
        (letters + filler[1:] + letters, 59, 59, 0, 0, 18, True),
        ("ab " * 150_000, 150_000, 300_000, 0, 0, 150_000, True),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(spark, [(None, case[0]) for case in cases])
    )
    result_rows = assess_quality(
        docs_df.selectExpr("*", "'old' AS kept"), NEUTRAL_MODEL
    ).collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in result_rows] == [
        case[1:] for case in cases
    ]
    assert [row.kept for row in result_rows] == [not case[-1] for case in cases]
    corpus.assert_conflicting_columns_preserved(result_rows)


def test_scores_match_expected_values(spark):
    trusted_df = create_documents_df(spark, [(1, "good day")])
    raw_df = create_documents_df(spark, [(1, "good day"), (2, "bad day"), (3, None)])
    scores = [
        row.score
        for row in assess_quality(
            raw_df, fit_likelihood_ratio(trusted_df, raw_df, prior_count=1)
        ).collect()
    ]
    # "day" and the end-of-text n-gram have the same relative frequency in both corpora.
    # The other three n-grams each have an expected count of 0.5 in the trusted corpus.
    assert scores == pytest.approx(
        [3 / 5 * math.log(2 / 1.5), 3 / 5 * math.log(1 / 1.5), 0], abs=1e-3
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_words(1, 30)), (1, generate_words(1, 30)), (2, "short")]
    )
    empty_df = create_documents_df(spark, [])
    filtered_df = drop_low_quality(docs_df, fit_likelihood_ratio(empty_df, docs_df))
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [1, 1],
    )
    assert not any(
        operator in get_executed_plan(filtered_df)
        for operator in ("Exchange", "Python")
    )
    assert (
        assess_quality(empty_df, fit_likelihood_ratio(empty_df, empty_df)).collect()
        == []
    )


def test_trusted_documents_require_consistent_positive_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
        (None, 1, 0),
    ]
    labels_df = corpus.create_df(
        spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    docs_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, 6, None)]
    )
    assert sorted(
        row.doc_id for row in filter_trusted_documents(docs_df, labels_df).collect()
    ) == [1, 5]


def test_held_out_accuracy(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_likelihood_ratio(
        filter_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")), docs_df
    )
    rows = (
        assess_quality(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == label and not row.toxic]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) / len(high_quality_kept) >= 0.99
    assert sum(low_quality_kept) / len(low_quality_kept) <= 0.1


def test_query_base_metrics_match_reference_sql(spark, sample_dir):
    expected = corpus.run_corpus_sql(queries_sql.BASE_QUALITY_METRICS, sample_dir)
    assert_same_rows(
        queries.document_quality(spark, sample_dir).select("doc_id", *METRIC_COLUMNS),
        expected,
    )
