"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+, Xiao et al. 2008).

1. Count shingles across the corpus and sort each set by ascending shingle frequency.
2. Deduplicate identical sets, regardless of count, and assign large near-duplicate groups to ``hubs``.
3. Shuffle and join only the prefixes, since sufficiently similar sets must share some of their first
   few shingles. The join runs on pairs of blocks (see ``tiles``) with length and positional filters.
4. Within each tile, verify every pair that passes the length, prefix, positional and suffix filters
   exactly once.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
)

from jamcast.llm.components import connected_components
from jamcast.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    flatten_row,
    join_results,
)
from jamcast.llm.hubs import find_spokes, with_stars
from jamcast.llm.ragged import Ragged
from jamcast.llm.tiles import (
    to_exact_fraction,
    link_tiles,
    required_overlap,
    count_overlaps,
    with_blocks,
)
from jamcast.llm.words import (
    SET_DIGEST_TYPE,
    minhash_bands,
    set_digests,
    shingles,
    split_words,
    slice_text_batches,
)
from jamcast.operators.joins import broadcast_if_small, skew_aware_join
from jamcast.storage.scratch import Workspace, checkpoint_with_metrics

# Prefixes are extended so that similar sets share this many prefix shingles. Unrelated texts often
# have one phrase in common, but rarely three.
SHARED_PREFIX_SHINGLES = 3
SUFFIX_PARTS = 4
COUNTER_BITS = 22

_COUNTER_STRIPES = 256
_PROFILE_SCHEMA = f"key {KEY_TYPE}, digest {SET_DIGEST_TYPE}, size long, bands array<long>, prefix array<long>"
# Among near-duplicates, the least edited variant is the one whose prefix shingles are most frequent.
_MEAN_PREFIX_RANK = "aggregate(prefix, 0D, (sum, shingle) -> sum + shiftrightunsigned(shingle, 32)) / size(prefix)"


def jaccard_clusters(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Cluster documents whose shingle sets meet the Jaccard threshold, directly or transitively.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Shingles are counted in ``2 ** counter_bits`` hashed counters; the
    number of counters bounds the broadcast size and affects only performance.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster) and ``n_links`` (the number of other rows it is directly similar to).

    Null or blank texts have no shingles and no links. Duplicate rows link to each other like any other
    identical texts. Rows with a null id are included, and their ``component_id`` is null only if the
    cluster has no non-null id. Texts are not truncated and other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    clusters = _compute_clusters(
        docs, similarity, shingle_words, counter_bits, count_links=True
    )
    return clusters.selectExpr(
        "key.doc_id", "n_shingles", "root.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``jaccard_clusters``), with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    clusters = _compute_clusters(
        docs, similarity, shingle_words, counter_bits, count_links=False
    )
    decisions = clusters.groupBy("key").agg(
        expr("bool_and(key = root) AS stays"), expr("count(1) AS rows")
    )
    duplicate_keys = checkpoint_with_metrics(
        decisions.where("NOT stays OR rows > 1"), repeated=count_if("stays")
    )
    flagged_docs = join_results(docs, duplicate_keys)
    deduplicated_docs = flagged_docs.where("stays IS NULL")
    if duplicate_keys.figures["repeated"]:
        deduplicated_docs = deduplicated_docs.unionByName(
            flagged_docs.where("stays").dropDuplicates(["key"])
        )
    return flatten_row(deduplicated_docs)


def _compute_clusters(
    docs: DataFrame,
    similarity: float,
    shingle_words: int,
    counter_bits: int,
    count_links: bool,
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``root`` for each row, plus ``n_links`` if ``count_links`` is set.

    Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of a
    hub all link to each other and their links can be counted without pairwise comparison. When only
    connectivity is needed, the full distance can be used.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    threshold = to_exact_fraction(similarity)
    ranks = spark.sparkContext.broadcast(
        _compute_frequency_ranks(docs, shingle_words, counter_bits)
    )
    prefix_filter = PrefixFilter(threshold, shingle_words, ranks)
    hub_filter = (
        replace(prefix_filter, similarity=(1 + threshold) / 2)
        if count_links
        else prefix_filter
    )

    with Workspace(spark) as workspace:
        profiles = workspace.stage(
            texts.mapInArrow(prefix_filter.profile, _PROFILE_SCHEMA)
        ).frame
        profile_aggs = [first(name).alias(name) for name in ("size", "bands", "prefix")]
        by_digest = profiles.where("size > 0").groupBy("digest")
        distinct_sets = workspace.stage(
            by_digest.agg(
                F.min("key").alias("node"), count("*").alias("copies"), *profile_aggs
            )
        )
        texts = texts.toDF("node", "text")
        scored_sets = distinct_sets.frame.withColumn(
            "centrality", expr(_MEAN_PREFIX_RANK)
        )
        spokes = find_spokes(
            scored_sets, texts, hub_filter.ordered_sets, hub_filter.are_linked
        )
        blocked_sets = with_blocks(
            with_stars(
                distinct_sets.frame.withColumn("family", col("bands")[0]), spokes
            )
        )
        candidates = checkpoint_with_metrics(
            blocked_sets.select("node", "block", "copies").join(
                _find_candidate_blocks(blocked_sets, threshold), "block"
            )
        )

        candidate_texts = texts.join(
            broadcast_if_small(candidates), "node"
        ).dropDuplicates(["node"])
        tile_links = link_tiles(
            candidate_texts, prefix_filter.ordered_sets, prefix_filter.are_linked
        )
        links = checkpoint_with_metrics(
            tile_links.unionByName(_intra_star_links(blocked_sets))
        ).frame
        cluster_assignments = checkpoint_with_metrics(
            distinct_sets.frame.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .where("links > 0 OR copies > 1")
            .join(connected_components(links.where("parent != node")), "node", "left")
            .selectExpr(
                "digest",
                "coalesce(root, node) AS root",
                "coalesce(links, 0) + copies - 1 AS links",
            )
        )
        # Both sides are materialized, so AQE can split partitions skewed by a large group of duplicates.
        clusters = profiles.join(
            cluster_assignments.frame, "digest", "left"
        ).selectExpr(
            "key",
            "size AS n_shingles",
            "coalesce(root, key) AS root",
            "coalesce(links, 0) AS n_links",
        )
        return checkpoint_with_metrics(
            clusters if count_links else clusters.drop("n_links")
        ).frame


def _intra_star_links(sets: DataFrame) -> DataFrame:
    """Return the links within each star in ``link_tiles`` format, treating the star as a clique."""
    members = sets.where("star IS NOT NULL").select("star", "node", "copies")
    stars = checkpoint_with_metrics(
        members.groupBy("star").agg(
            F.min("node").alias("parent"), F.sum("copies").alias("rows")
        )
    )
    return skew_aware_join(members, stars, ["star"]).selectExpr(
        "node", "parent", "rows - copies AS links"
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index with size and position bounds per ``block`` and prefix ``shingle``."""
    return (
        sets.selectExpr(
            "block", "star", "size", "posexplode(prefix) AS (position, shingle)"
        )
        .groupBy("block", "shingle")
        .agg(
            expr("min(size) AS smallest"),
            expr("max(size) AS largest"),
            expr("max(size - position) AS rest"),
            expr("count_if(star IS NULL) > 1 AS several"),
        )
    )


def _find_candidate_blocks(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Find candidate block pairs by joining on prefix shingles. Filters use each block's loosest bounds.

    A star is treated as a single block in the join, so its own blocks are never paired. Each match with
    a star is then expanded to the star's blocks that contain the shingle.
    """
    numerator, denominator = similarity.as_integer_ratio()
    non_star_sets = sets.where("star IS NULL").repartition("block")
    star_sets = sets.where("star IS NOT NULL")
    postings = _build_postings(non_star_sets).union(
        _build_postings(star_sets.withColumn("block", col("star")))
    )
    order_condition = (
        "a.block < b.block OR a.block = b.block AND a.several AND b.several"
    )
    length_condition = f"{denominator} * a.largest >= {numerator} * b.smallest AND {denominator} * b.largest >= {numerator} * a.smallest"
    min_overlap_expr = f"({numerator} * (a.smallest + b.smallest) + {numerator + denominator - 1}) DIV {numerator + denominator} AS needed"
    matches = (
        postings.alias("a")
        .join(
            postings.alias("b").hint("merge"),
            expr(
                f"a.shingle = b.shingle AND ({order_condition}) AND {length_condition}"
            ),
        )
        .selectExpr(
            "a.shingle",
            "a.block AS first",
            "b.block AS second",
            "least(a.rest, b.rest) AS rest",
            min_overlap_expr,
        )
    )
    star_blocks = checkpoint_with_metrics(
        star_sets.selectExpr("star", "block", "explode(prefix) AS shingle").distinct()
    )
    for side in ("first", "second"):
        matches = skew_aware_join(
            matches,
            star_blocks.part(f"star AS {side}", "shingle", "block"),
            [side, "shingle"],
        )
        matches = matches.withColumn(side, coalesce("block", side)).drop("block")
    return (
        matches.groupBy("first", "second")
        .agg(
            expr("bool_or(rest >= needed) AS early_enough"),
            expr(
                f"count(1) >= least(min(needed), {SHARED_PREFIX_SHINGLES}) AS often_enough"
            ),
        )
        .where("early_enough AND often_enough")
        .selectExpr("stack(2, first, second, second, first) AS (block, partner)")
        .groupBy("block")
        .agg(collect_set("partner").alias("partners"))
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Executor-side steps of the similarity join."""

    similarity: Fraction
    shingle_words: int
    rarity_ranks: Broadcast

    def ordered_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles in ascending frequency order.

        The high bits of a hash are its counter index. Replacing them with that counter's rank
        is lossless and lets a plain sort produce frequency order.
        """
        ranks = self.rarity_ranks.value
        shingle_hashes = shingles(split_words(texts).hashes, self.shingle_words)
        shift = _counter_shift(len(ranks))
        counter_indices = shingle_hashes.values >> shift
        return shingle_hashes.holding(
            shingle_hashes.values
            ^ ((counter_indices ^ ranks[counter_indices.view(np.int64)]) << shift)
        ).as_sets()

    def prefixes(self, sets: Ragged, min_shared: int) -> Ragged:
        """Return each set's prefix, sized so that similar sets share ``min_shared`` prefix shingles."""
        numerator, denominator = self.similarity.as_integer_ratio()
        max_unmatched = sets.sizes * (denominator - numerator) // denominator
        return sets.cut(
            sets.offsets[:-1], np.minimum(max_unmatched + min_shared, sets.sizes)
        )

    def profile(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's key, set digest, size, band keys and prefix for candidate generation."""
        for batch in slice_text_batches(batches):
            sets = self.ordered_sets(batch["text"])
            prefixes = self.prefixes(sets, SHARED_PREFIX_SHINGLES)
            columns = [
                batch["key"],
                set_digests(sets),
                sets.sizes,
                _compute_band_keys(sets).to_arrow(),
                prefixes.to_arrow(),
            ]
            yield pa.record_batch(columns, ["key", "digest", "size", "bands", "prefix"])

    def are_linked(
        self, sets: Ragged, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs that meet the similarity threshold. Each filter tightens the overlap bound."""
        sizes = sets.sizes
        prefixes = self.prefixes(sets, 1)
        rank_index = _RankIndex(sets)
        min_overlap = required_overlap(self.similarity, sizes[left] + sizes[right])
        candidates = np.flatnonzero(
            np.minimum(sizes[left], sizes[right]) >= min_overlap
        )

        x, y = left[candidates], right[candidates]
        prefix_overlap = count_overlaps(prefixes, x, y)
        prefix_end_ranks = rank_index.rank_at(np.arange(len(sets)), prefixes.sizes - 1)
        x_start, y_start = (
            rank_index.count_up_to(
                side, np.minimum(prefix_end_ranks[x], prefix_end_ranks[y])
            )
            for side in (x, y)
        )
        positional_bound = prefix_overlap + np.minimum(
            sizes[x] - x_start, sizes[y] - y_start
        )
        is_candidate = (prefix_overlap > 0) & (
            positional_bound >= min_overlap[candidates]
        )

        suffix_bound = prefix_overlap[is_candidate] + rank_index.suffix_bound(
            x[is_candidate],
            x_start[is_candidate],
            y[is_candidate],
            y_start[is_candidate],
        )
        candidates = candidates[is_candidate][
            suffix_bound >= min_overlap[candidates[is_candidate]]
        ]

        is_linked = np.zeros(len(left), bool)
        is_linked[candidates] = (
            count_overlaps(sets, left[candidates], right[candidates])
            >= min_overlap[candidates]
        )
        return is_linked


class _RankIndex:
    """Index for vectorized binary search over sorted sets, keyed by shingle rank across all the sets."""

    def __init__(self, sets: Ragged):
        self._starts = sets.offsets[:-1]
        self._sizes = sets.sizes
        self._ranks = np.unique(sets.values, return_inverse=True)[1]
        self._codes = sets.rows * len(self._ranks) + self._ranks

    def rank_at(self, set_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._ranks[self._starts[set_indices] + positions]

    def count_up_to(self, set_indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                self._codes, set_indices * len(self._ranks) + ranks, "right"
            )
            - self._starts[set_indices]
        )

    def suffix_bound(
        self, x: np.ndarray, x_start: np.ndarray, y: np.ndarray, y_start: np.ndarray
    ) -> np.ndarray:
        """Upper-bound the suffix overlap by splitting at the same pivots and summing the smaller part sizes."""
        bound = np.zeros(len(x), np.int64)
        for remaining_parts in range(SUFFIX_PARTS, 0, -1):
            x_end = x_start + (self._sizes[x] - x_start) // remaining_parts
            y_end = np.maximum(self.count_up_to(y, self.rank_at(x, x_end - 1)), y_start)
            bound += np.minimum(x_end - x_start, y_end - y_start)
            x_start, y_start = x_end, y_end
        return bound


def _compute_band_keys(sets: Ragged) -> Ragged:
    """Compute MinHash band keys that near-duplicates are likely to share.

    The keys only select families and hubs and do not affect which pairs link. They use the middle half
    of each set, which excludes both rare shingles from edits and frequent ones from common phrases.
    """
    quarter = sets.sizes // 4
    return minhash_bands(
        sets.cut(sets.offsets[:-1] + quarter, sets.sizes - 2 * quarter), bands=4, rows=2
    )


def _compute_frequency_ranks(
    docs: DataFrame, shingle_words: int, counter_bits: int
) -> np.ndarray:
    """Rank the hashed shingle counters by ascending count."""
    stripe_schema = "stripe long, counts binary"
    counts = np.zeros(1 << counter_bits, np.float32)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_shingles, shingle_words, len(counts)), stripe_schema
    )
    for row in (
        partial_counts.repartition("stripe")
        .mapInArrow(_sum_stripes, stripe_schema)
        .collect()
    ):
        counts.reshape(_COUNTER_STRIPES, -1)[row.stripe] = np.frombuffer(
            row.counts, np.float32
        )
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint32)
    return ranks


def _count_shingles(
    width: int, counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(counters, np.float32)
    for batch in slice_text_batches(batches):
        shingle_hashes = shingles(split_words(batch["text"]).hashes, width).values
        np.add.at(
            counts,
            (shingle_hashes >> _counter_shift(counters)).view(np.int64),
            np.float32(1),
        )
    if counts.any():
        yield _stripes_to_batch(dict(enumerate(counts.reshape(_COUNTER_STRIPES, -1))))


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            sums[stripe] = sums.get(stripe, 0) + np.frombuffer(
                counts.as_buffer(), np.float32
            )
    if sums:
        yield _stripes_to_batch(sums)


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stripe": list(stripes),
            "counts": [counts.tobytes() for counts in stripes.values()],
        }
    )


def _counter_shift(counters: int) -> np.uint64:
    return np.uint64(65 - counters.bit_length())
