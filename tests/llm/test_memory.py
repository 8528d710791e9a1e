"""Tests that a reused Python worker releases freed memory after a task."""

import pyarrow as pa

from jamcast.llm import words
from jamcast.llm.memory import release_freed_memory


def test_releases_freed_memory_after_reading_all_batches(monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        words,
        "release_freed_memory",
        lambda: release_calls.append(release_freed_memory()),
    )
    batches = [
        pa.record_batch({"text": ["one", None]}),
        pa.record_batch({"text": ["two"]}),
    ]
    assert list(words.slice_text_batches(batches)) == batches
    assert len(release_calls) == 1
