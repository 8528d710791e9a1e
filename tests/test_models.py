"""Tests that evaluate the classifiers on held-out incidents against a rule-based baseline."""

import numpy as np
import pandas as pd
import pytest
from jamcast.queries import features, features_sql, statistics_sql
from jamcast.queries.inputs_sql import LABELLED
from jamcast.sources.tables import read_table
from tests.support import assert_same_rows, frame, macro_f1, run_sql


def compute_baseline_f1(labelled_pdf: pd.DataFrame, is_test: pd.Series) -> float:
    """Return the macro F1 of predicting High for road closures, else the cause's most frequent training class."""
    mode_by_cause = (
        labelled_pdf[~is_test]
        .groupby("event_cause")
        .target.agg(lambda labels: labels.mode()[0])
    )
    test_pdf = labelled_pdf[is_test]
    return macro_f1(
        test_pdf.target,
        np.where(test_pdf.closure, 2, test_pdf.event_cause.map(mode_by_cause)),
    )


def assert_probabilities(probabilities: np.ndarray) -> None:
    assert probabilities.shape[1] == 3
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_leak_free_features_are_fitted_on_training_split_only(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = features.leak_free_features(spark, data_dir).toArrow()
    sql = f"""WITH {LABELLED},
        sides AS (SELECT DISTINCT labelled.*, side FROM labelled LEFT JOIN found USING (id)),
        fitted_on AS (FROM sides WHERE side = 'train'), {statistics_sql.FIT}
        SELECT id, target, side, {features_sql.STATISTICS}, {features_sql.CODES} FROM sides"""
    assert_same_rows(actual, run_sql(sql, data_dir, found=actual))
