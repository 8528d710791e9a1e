"""Tests for the licence classifier on synthetic notices with wording not seen in training."""

import pytest

from jamcast.llm import queries
from jamcast.llm.licences import (
    UNKNOWN,
    fit_licence_model,
    generate_notice_examples,
    scan_licences,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import read_rows

FILLER_TEXT = " ".join(generate_words(1, 80))
HELD_OUT_CASES = {
    "Our library is open source and licensed under the MIT license, so have fun.": "mit",
    "(c) 2004 Somebody. All Rights Reserved": "proprietary",
    "Photos: Creative Commons Attribution-NonCommercial 4.0 License": "cc-by-nc",
    "Content is licensed under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "These slides are licensed under CC BY 4.0!": "cc-by",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "It is offered under the GNU Lesser General Public License v2.1": "lgpl",
    "The tool comes under the GNU General Public License v2.": "gpl",
    f"{FILLER_TEXT} Licensed under the Apache License, Version 2.0 {FILLER_TEXT}": "apache",
    f"{FILLER_TEXT}\nReleased under the MIT License.\n\nLicensed under CC BY-NC 4.0.": "cc-by-nc",
}
NO_LICENCE_TEXTS = [
    "My fishing license ran out under the new rules.",
    "MIT opened its doors to the general public.",
    "Released under the Imaginary Gadget License.",
    FILLER_TEXT,
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_licence_model(queries.read_corpus_table(spark, sample_dir, "documents"))


def detect_licences(spark, model, texts) -> list:
    return [
        row.licence
        for row in scan_licences(
            create_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    ]


def test_classifies_held_out_notices(spark, model):
    assert detect_licences(spark, model, HELD_OUT_CASES) == list(
        HELD_OUT_CASES.values()
    )
    assert set(detect_licences(spark, model, NO_LICENCE_TEXTS)) <= {None, UNKNOWN}


def test_accuracy_and_calibration_on_unseen_variants(spark, model):
    texts, labels = zip(*generate_notice_examples(variants=4, seed=99))
    rows = scan_licences(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert (
        sum((row.licence or UNKNOWN) == label for row, label in zip(rows, labels))
        / len(rows)
        > 0.95
    )
    predictions = [
        (notice.probability, notice.family == label)
        for row, label in zip(rows, labels)
        for notice in row.notices
    ]
    assert (
        abs(sum(probability - is_correct for probability, is_correct in predictions))
        / len(predictions)
        < 0.03
    )


def test_prediction_without_template_match_is_unknown(spark, model):
    row = scan_licences(
        create_documents_df(spark, [(1, "Released under the MIT License.")]),
        model,
        min_template_share=1,
    ).first()
    assert (row.licence, row.notices[0].family, row.notices[0].template_share) == (
        UNKNOWN,
        "mit",
        0.75,
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{FILLER_TEXT}\n" * 3000 + "All rights reserved."
    docs_df = corpus.with_conflicting_columns(
        create_documents_df(
            spark, [(None, None), (1, ""), (1, ""), (2, " \n."), (3, long_text)]
        )
    )
    result_rows = scan_licences(
        docs_df.selectExpr("*", "1 AS licence"), model
    ).collect()
    assert [
        (row.licence, [notice.paragraph for notice in row.notices])
        for row in result_rows
    ] == [(None, [])] * 4 + [("proprietary", [3000])]
    corpus.assert_conflicting_columns_preserved(result_rows)
    empty_df = create_documents_df(spark, [])
    assert scan_licences(empty_df, fit_licence_model(empty_df)).collect() == []


def test_query_detects_sample_notices_without_false_positives(spark, sample_dir):
    family_by_phrase = {
        "All rights reserved.": "proprietary",
        "CC BY-NC 4.0": "cc-by-nc",
        "GNU General Public License": "gpl",
        "Apache License": "apache",
        "MIT License": "mit",
    }
    expected = {
        row["doc_id"]: next(
            (
                family
                for phrase, family in family_by_phrase.items()
                if phrase in row["text"]
            ),
            None,
        )
        for row in read_rows(sample_dir, "documents")
    }
    assert {
        row.doc_id: row.licence
        for row in queries.document_licences(spark, sample_dir).collect()
    } == expected
