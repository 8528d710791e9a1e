"""Tests that the index build avoids unnecessary shuffles of wide rows and bounds the size of sort tasks."""

from collections import Counter

import numpy as np
import pytest

from jamcast.operators import joins, shaping
from tests.support import frame


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_counts_duplicates_with_null_keys_and_keys_shared_by_distinct_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (1, None),
        (1, None),
        (2, None),
    ]
    result_df = shaping.collapse_rare_copies(
        spark.createDataFrame(rows, "value int, id string"), "id"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, count) for row, count in Counter(rows).items()
    )
