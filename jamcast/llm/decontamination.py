"""Detect benchmark contamination in documents with size-partitioned MinHash (based on Zhu et al. 2016).

A short item and a long document have a tiny Jaccard similarity even if one contains the other, so
plain MinHash would miss them. Items are therefore partitioned by size, in powers of two, and for
each partition documents are split into windows of that size. A containment threshold then gives a
lower bound on the probability that an item's MinHash matches a window's, regardless of the document's
length or where the item's shingles occur. That bound determines the number of hash functions.

The corpus is shingled once. Tasks emit only the MinHashes and shingles that could match an item.
These are joined to the items, and each candidate is verified by exact containment.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, expr

from jamcast.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    flatten_row,
    join_results,
)
from jamcast.llm.ragged import Ragged, permutation_multipliers
from jamcast.llm.tiles import to_exact_fraction
from jamcast.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    shingles,
    split_words,
    slice_text_batches,
)
from jamcast.operators.joins import skew_aware_join
from jamcast.storage.scratch import MeasuredFrame, checkpoint_with_metrics

# The broadcast bitmap of item shingles is capped at 16 MB; a denser one only lets more false positives through.
MAX_BITMAP_BITS = 1 << 27
BITMAP_BITS_PER_SHINGLE = 1024

_ITEM_INDEX_SCHEMA = "item_id long, item binary, size long, window long, shingles array<long>, minhashes array<long>"
_CANDIDATE_SCHEMA = f"key {KEY_TYPE}, seen array<long>, minhashes array<long>"


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it contains at least ``share`` of the item's distinct shingles.

    ``miss_chance`` bounds the false negative probability of candidate generation for such a pair.
    """

    share: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    @property
    def threshold(self) -> Fraction:
        """The containment threshold ``share`` as an exact fraction."""
        return to_exact_fraction(self.share)

    @property
    def hash_functions(self) -> int:
        """The number of hash functions needed to satisfy ``miss_chance``.

        An item is more than half the window size, so it makes up at least a third of their union.
        """
        return math.ceil(math.log(self.miss_chance) / math.log(1 - self.threshold / 3))

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return all shingle hashes of each text, in order."""
        return shingles(
            split_words(texts, WHITE_SPACE_AND_PUNCTUATION).hashes, self.shingle_words
        )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of each matched ``item_id`` and its ``containment``.

    Word matching ignores ASCII punctuation and ASCII case. An item shorter than one shingle is too
    short to match reliably as a substring, so it matches only documents consisting of just those words.

    Null and blank documents and items never match. Items are deduplicated; duplicate documents and
    null ids are returned like any other row. Texts are not truncated. Existing ``contaminated`` and
    ``leaks`` columns are overwritten. If ``items`` is empty nothing is flagged, and empty ``docs``
    produces empty output.
    """
    docs_with_matches = join_results(docs, _find_contaminated(docs, items, rule))
    return flatten_row(
        docs_with_matches,
        contaminated=col("leaks").isNotNull(),
        leaks=coalesce("leaks", array()),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, and return the rest unchanged."""
    return flatten_row(
        join_results(docs, _find_contaminated(docs, items, rule)).where("leaks IS NULL")
    )


def _find_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> MeasuredFrame:
    """Return the ``key`` and ``leaks`` of each contaminated document."""
    item_key_expr = "unhex(md5(to_json(struct(item_id, text)))) AS item"
    distinct_items = items.selectExpr(
        "bigint(item_id) AS item_id", item_key_expr, "text"
    ).distinct()
    index = checkpoint_with_metrics(
        distinct_items.mapInArrow(
            partial(_index_items, rule), _ITEM_INDEX_SCHEMA
        ).where("size > 0"),
        windows=collect_set("window"),
        shingles=F.sum("size"),
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(index))
    probe_fn = partial(
        _probe_candidates, rule, sorted(index.figures["windows"]), bitmap
    )
    candidate_docs = checkpoint_with_metrics(
        select_keyed_texts(docs)
        .mapInArrow(probe_fn, _CANDIDATE_SCHEMA)
        .dropDuplicates(["key"])
    ).frame

    numerator, denominator = rule.threshold.as_integer_ratio()
    probes = candidate_docs.selectExpr(
        "key", "bigint(size(seen)) AS n_seen", "explode(minhashes) AS minhash"
    )
    candidate_pairs = (
        skew_aware_join(
            probes,
            index.part("item", "size", "explode(minhashes) AS minhash"),
            ["minhash"],
            "inner",
        )
        .where(f"{denominator} * n_seen >= {numerator} * size")
        .select("key", "item")
        .distinct()
        .join(candidate_docs.select("key", "seen"), "key")
    )
    return checkpoint_with_metrics(
        skew_aware_join(
            candidate_pairs,
            index.part("item", "item_id", "size", "shingles"),
            ["item"],
            "inner",
        )
        .withColumn("shared", expr("bigint(size(array_intersect(seen, shingles)))"))
        .where(f"{denominator} * shared >= {numerator} * size")
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, shared / size AS containment))) AS leaks"
            )
        )
    )


def _build_bitmap(index: MeasuredFrame) -> np.ndarray:
    target_bits = BITMAP_BITS_PER_SHINGLE * (index.figures["shingles"] or 1)
    bitmap = np.zeros(
        min(1 << target_bits.bit_length(), MAX_BITMAP_BITS) // 64, np.int64
    )
    bitmap_words = (
        index.frame.selectExpr("explode(shingles) AS shingle")
        .groupBy(expr(f"int(shiftright(shingle, 6) & {len(bitmap) - 1}) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
        .toArrow()
    )
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1 == 1


def _compute_minhashes(shingle_sets: Ragged, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes`` for each set, one per row."""
    return np.stack(
        [
            shingle_sets.holding(shingle_sets.values * multiplier).reduce(np.minimum)
            for multiplier in permutation_multipliers(num_hashes)
        ],
        1,
    )


def _index_items(
    rule: ContainmentRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = rule.shingles(batch["text"]).as_sets()
        windows = 1 << np.ceil(np.log2(np.maximum(shingle_sets.sizes, 1))).astype(
            np.int64
        )
        # Offset the hashes by the window size, so join keys don't collide across size partitions.
        minhashes = (
            _compute_minhashes(shingle_sets, rule.hash_functions)
            + windows.view(np.uint64)[:, None]
        )
        signatures = Ragged.of_sizes(
            minhashes.ravel(), np.full(len(shingle_sets), rule.hash_functions)
        )
        columns = [
            batch["item_id"],
            batch["item"],
            shingle_sets.sizes,
            windows,
            shingle_sets.to_arrow(),
            signatures.to_arrow(),
        ]
        yield pa.record_batch(
            columns, ["item_id", "item", "size", "window", "shingles", "minhashes"]
        )


def _probe_candidates(
    rule: ContainmentRule,
    windows: list[int],
    bitmap: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidate documents with the shingles and window MinHashes that pass the bitmap filter."""
    for batch in slice_text_batches(batches):
        doc_shingles = rule.shingles(batch["text"])
        in_bitmap = _is_marked(bitmap.value, doc_shingles.values)
        if not in_bitmap.any():
            continue
        rows, minhashes = zip(
            *[
                _window_minhashes(rule, window_size, doc_shingles, in_bitmap)
                for window_size in windows
            ]
        )
        probes = Ragged.of_rows(
            np.concatenate(minhashes), np.concatenate(rows), len(batch)
        ).as_sets()
        columns = [
            batch["key"],
            doc_shingles.where(in_bitmap).as_sets().to_arrow(),
            probes.to_arrow(),
        ]
        yield pa.record_batch(columns, ["key", "seen", "minhashes"]).filter(
            pa.array(probes.sizes > 0)
        )


def _window_minhashes(
    rule: ContainmentRule, window_size: int, doc_shingles: Ragged, in_bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and window MinHashes for one size partition.

    A MinHash can match only if its shingle is in the bitmap, so all others are dropped.
    """
    hit_indices = np.flatnonzero(in_bitmap)
    rows = np.searchsorted(doc_shingles.offsets, hit_indices, "right") - 1
    has_min_hits = np.bincount(rows)[rows] >= math.ceil(
        rule.threshold * (window_size // 2 + 1)
    )
    hit_indices = hit_indices[has_min_hits]
    rows = rows[has_min_hits]
    window_starts, first_hits = np.unique(
        hit_indices - (hit_indices - doc_shingles.offsets[rows]) % window_size,
        return_index=True,
    )
    rows = rows[first_hits]

    window_shingles = doc_shingles.cut(
        window_starts,
        np.minimum(window_size, doc_shingles.offsets[rows + 1] - window_starts),
    )
    hit_shingles = Ragged(
        doc_shingles.values[hit_indices], np.append(first_hits, len(hit_indices))
    )
    minhashes = _compute_minhashes(window_shingles, rule.hash_functions)
    can_match = minhashes == _compute_minhashes(hit_shingles, rule.hash_functions)
    return np.repeat(rows, can_match.sum(axis=1)), minhashes[can_match] + np.uint64(
        window_size
    )
