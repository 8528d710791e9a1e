"""Detection of exact duplicate passages across documents, ignoring line breaks.

Shuffling a hash for every sliding window of words would move more data than the corpus itself. Instead,
each window is represented by its *anchor*, the minimum hash of the shorter n-grams in it (winnowing,
Schleimer et al. 2003). Adjacent windows usually share an anchor, and identical windows always do.
Anchors are therefore counted first, and only windows with a shared anchor are compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, explode

from jamcast.llm.ragged import Ragged, hash_isin, concat_ranges, mix64
from jamcast.llm.words import phrase_hashes, split_words, slice_text_batches
from jamcast.storage.scratch import checkpoint_with_metrics


def compute_anchors(words: Ragged, width: int) -> Ragged:
    """Return the distinct anchors of all ``width``-word windows in each row."""
    starts = _window_starts(words, width)
    return (
        starts.holding(_anchors_by_position(words, width)[starts.values])
        .without_runs()
        .as_sets()
    )


def find_shared_anchors(docs: DataFrame) -> DataFrame:
    """Return, for each ``key``, the ``anchors`` that also occur in another row."""
    exploded = docs.select("key", explode("anchors").alias("anchor"))
    shared_anchors = checkpoint_with_metrics(
        exploded.groupBy("anchor").count().where("count > 1").select("anchor")
    ).frame
    return (
        exploded.join(shared_anchors, "anchor")
        .groupBy("key")
        .agg(collect_set("anchor").alias("anchors"))
    )


def find_first_occurrences(candidates: DataFrame, width: int) -> DataFrame:
    """Return, as ``first_with``, the hashes of the windows that first occur in each document.

    Expects ``serial``, ``text`` and shared ``anchors``. A partially aggregated minimum assigns each window
    to its first document only, so even a window found in a third of all documents is not a hot key.
    """
    anchored_docs = candidates.where("anchors IS NOT NULL").select(
        "serial", "text", "anchors"
    )
    windows = anchored_docs.mapInArrow(
        partial(_list_windows, width), "serial long, hash long"
    )
    first_occurrences = windows.groupBy("hash").agg(F.min("serial").alias("serial"))
    return first_occurrences.groupBy("serial").agg(
        collect_list("hash").alias("first_with")
    )


def find_duplicate_windows(
    words: Ragged, width: int, shared_anchors: Ragged, first_occurrences: Ragged
) -> np.ndarray:
    """Return the flat word offsets of the windows that also occur in an earlier document."""
    starts, hashes = _anchored_windows(words, width, shared_anchors)
    is_first = hash_isin(
        hashes + mix64(starts.rows),
        first_occurrences.values + mix64(first_occurrences.rows),
    )
    return starts.values[~is_first]


def _list_windows(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"]).hashes
        starts, hashes = _anchored_windows(
            words, width, Ragged.from_arrow(batch["anchors"])
        )
        yield pa.record_batch(
            {"serial": batch["serial"].take(starts.rows), "hash": hashes.view(np.int64)}
        )


def _anchored_windows(
    words: Ragged, width: int, shared_anchors: Ragged
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets and hashes of the windows with a shared anchor."""
    starts = _window_starts(words, width)
    starts = starts.where(
        hash_isin(
            _anchors_by_position(words, width)[starts.values], shared_anchors.values
        )
    )
    return starts, phrase_hashes(words.values, starts.values, starts.values + width)


def _window_starts(words: Ragged, width: int) -> Ragged:
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(concat_ranges(words.offsets[:-1], counts), counts)


def _anchors_by_position(words: Ragged, width: int) -> np.ndarray:
    """Return the anchor of the window starting at each offset of the flat word array."""
    # Shorter n-grams would match by chance more often, and longer ones would produce more anchors.
    ngram_size = max(2 * width // 5, 1)
    starts = np.arange(len(words.values) - ngram_size + 1)
    min_hashes = phrase_hashes(words.values, starts, starts + ngram_size)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes
