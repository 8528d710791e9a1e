"""Compare candidate sets in bounded tiles, so near-duplicate groups never explode into one row per pair.

Sets that are likely similar share a *family*, which is split into *blocks* of bounded size. Candidate
generation selects the block pairs, or *tiles*, that may contain links. Any two sets are compared in
at most one tile, and a large family's tiles are distributed across the cluster. Each tile emits one
row per linked member: its link count in that tile and the smallest member it is connected to.

Family assignment only affects performance; the resulting links are always the same.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from jamcast.llm.memory import release_freed_memory
from jamcast.llm.ragged import Ragged, concat_ranges, chunk_slices
from jamcast.llm.words import slice_text_batches
from jamcast.operators.joins import skew_aware_join
from jamcast.storage.scratch import checkpoint_with_metrics

MAX_BLOCK_SETS = 512
MAX_BLOCK_SHINGLES = 1 << 18

_SHINGLES_PER_STEP = 1 << 14
_BIT_WORDS_PER_STEP = 1 << 18


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction, avoiding floating-point error for pairs on the boundary."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(100_000)


def required_overlap(threshold: Fraction, size_sums: np.ndarray) -> np.ndarray:
    """Return the minimum intersection size for two sets to meet the Jaccard similarity threshold."""
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def with_blocks(sets: DataFrame) -> DataFrame:
    """Add a ``block`` column derived from each set's ``node``, ``family`` and ``size``."""
    family_load = F.sum(greatest("size", lit(MAX_BLOCK_SHINGLES // MAX_BLOCK_SETS)))
    large_families = (
        sets.groupBy("family")
        .agg(ceil(family_load / MAX_BLOCK_SHINGLES).alias("parts"))
        .where("parts > 1")
    )
    block = expr("xxhash64(family, pmod(xxhash64(node), coalesce(parts, 1)))")
    return (
        skew_aware_join(sets, checkpoint_with_metrics(large_families), ["family"])
        .withColumn("block", block)
        .drop("parts")
    )


def link_tiles(
    members: DataFrame, to_sets: Callable, are_linked: Callable
) -> DataFrame:
    """Compare members (``node``, ``block``, ``partners``, ``copies``, ``text``) within their tiles.

    Each member is replicated to the tiles that pair its block with its ``partners``. ``to_sets``
    converts texts to sets, and ``are_linked(sets, left, right)`` tests pairs of them. Returns
    (``node``, ``parent``, ``links``), where each link is weighted by the other member's ``copies``.
    """
    node_type = members.schema["node"].dataType.simpleString()
    sets = members.select("node", "block", "partners", "copies", "text").mapInArrow(
        partial(_with_sets, to_sets),
        f"node {node_type}, block long, partners array<long>, copies long, shingles array<long>",
    )
    member = struct("node", expr("block <= partner AS in_first"), "copies", "shingles")
    tiles = (
        sets.withColumn("partner", explode("partners"))
        .groupBy(
            least("block", "partner").alias("first"),
            greatest("block", "partner").alias("second"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .where("size(members) > 1")
        .selectExpr("first = second AS one_block", "members")
    )
    return tiles.mapInArrow(
        partial(_link_batches, are_linked),
        f"node {node_type}, parent {node_type}, links long",
    )


def count_overlaps(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair, using bitmaps of the values found in multiple sets."""
    _, value_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_indices = sets.holding((np.cumsum(is_shared) - 1)[value_ids]).where(
        is_shared[value_ids]
    )
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    bit_masks = np.uint64(1) << (bit_indices.values & 63).view(np.uint64)
    np.add.at(bitmaps, bit_indices.rows * width + (bit_indices.values >> 6), bit_masks)
    bitmaps = bitmaps.reshape(-1, width)

    overlaps = np.zeros(len(left), np.int64)
    step = _BIT_WORDS_PER_STEP // width + 1
    for start in range(0, len(left), step):
        pairs = slice(start, start + step)
        overlaps[pairs] = np.bitwise_count(
            bitmaps[left[pairs]] & bitmaps[right[pairs]]
        ).sum(axis=1)
    return overlaps


def _with_sets(
    to_sets: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "shingles", to_sets(batch["text"]).to_arrow()
        )


def _link_batches(
    are_linked: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the links in each tile, batching small tiles since most hold only two or three sets."""
    for batch in batches:
        set_sizes = (
            batch["members"].flatten().field("shingles").value_lengths().to_numpy()
        )
        tile_sizes = Ragged.of_sizes(
            set_sizes, batch["members"].value_lengths().to_numpy()
        ).reduce(np.add)
        for rows in chunk_slices(
            np.append(0, np.cumsum(tile_sizes)), _SHINGLES_PER_STEP
        ):
            yield _link(are_linked, batch[rows])
        release_freed_memory()


def _link(are_linked: Callable, tiles: pa.RecordBatch) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    left, right = _candidate_pairs(tiles)
    is_linked = are_linked(Ragged.from_arrow(members.field("shingles")), left, right)
    left, right = left[is_linked], right[is_linked]

    copies = members.field("copies").to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    nodes = members.field("node")
    parents = nodes.take(_component_roots(len(members), left, right))
    return pa.record_batch(
        {"node": nodes, "parent": parents, "links": link_counts}
    ).filter(pa.array(link_counts > 0))


def _candidate_pairs(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return member index pairs within each tile. Same-block pairs occur only in that block's own tile."""
    counts = tiles["members"].value_lengths().to_numpy()
    member_indices = np.arange(counts.sum())
    num_following = np.repeat(np.cumsum(counts), counts) - member_indices - 1
    left = np.repeat(member_indices, num_following)
    right = concat_ranges(member_indices + 1, num_following)
    is_single_block = np.repeat(
        tiles["one_block"].to_numpy(zero_copy_only=False), counts
    )
    in_first_block = (
        tiles["members"].flatten().field("in_first").to_numpy(zero_copy_only=False)
    )
    is_candidate = is_single_block[left] | (
        in_first_block[left] != in_first_block[right]
    )
    return left[is_candidate], right[is_candidate]


def _component_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
