"""Tests that training data deduplication only shuffles incidents with duplicate IDs."""

import pytest
from jamcast.operators import shaping
from jamcast.operators.feature_table import TrainingData
from jamcast.queries import inputs
from tests.support import make_incident, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> TrainingData:
    incidents = [make_incident(incident_id) for incident_id in "abcb"]
    return inputs.load_training_data(
        spark, write_tables(tmp_path_factory.mktemp("copies"), incidents=incidents)
    )


@pytest.fixture
def shuffled(monkeypatch) -> list[str]:
    """Record the IDs of the full rows grouped by ``collapse_copies`` during the test."""
    ids = []
    original_collapse = shaping.collapse_copies

    def record_and_collapse(df):
        ids.extend(row.id for row in df.collect() if "id" in row)
        return original_collapse(df)

    monkeypatch.setattr(shaping, "collapse_copies", record_and_collapse)
    return ids


def test_experiments_deduplicate_without_shuffling_unique_incidents(data, shuffled):
    assert (
        data.distinct.frame.orderBy("id").collect()
        == data.history.rows.distinct().orderBy("id").collect()
    )
    assert shuffled == ["b", "b"]
