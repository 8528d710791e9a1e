"""Substring deduplication: remove paragraphs and passages that appear in an earlier document.

1. Deduplicate identical paragraphs and compute MinHash LSH bands, tuned for high recall, for each.
2. Verify band collisions by exact Jaccard similarity. In large buckets, compare against one central
   paragraph first (``hubs``), then check the remaining candidates in ``tiles``. The earliest
   document in each connected component keeps its paragraphs.
3. Match word windows exactly (``passages``) to catch passages embedded in other text, where the
   enclosing paragraph falls below the similarity threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    when,
)

from jamcast.llm.components import connected_components
from jamcast.llm.documents import (
    KEY_TYPE,
    select_keyed_texts,
    join_texts,
    flatten_row,
    join_results,
)
from jamcast.llm.hubs import find_spokes, with_stars
from jamcast.llm.passages import (
    compute_anchors,
    find_first_occurrences,
    find_shared_anchors,
    find_duplicate_windows,
)
from jamcast.llm.ragged import Ragged, concat_ranges, mix64
from jamcast.llm.tiles import (
    to_exact_fraction,
    link_tiles,
    required_overlap,
    count_overlaps,
    with_blocks,
)
from jamcast.llm.words import (
    SET_DIGEST_TYPE,
    Words,
    minhash_bands,
    set_digests,
    shingles,
    split_words,
    slice_text_batches,
)
from jamcast.operators.joins import broadcast_if_small
from jamcast.storage.scratch import MeasuredFrame, Workspace, checkpoint_with_metrics

_PARAGRAPH_TYPE = f"struct<start: long, end: long, digest: {SET_DIGEST_TYPE}, size: long, bands: array<long>>"
_PROFILE_SCHEMA = (
    f"key {KEY_TYPE}, paragraphs array<{_PARAGRAPH_TYPE}>, anchors array<long>"
)
_REMOVAL_SCHEMA = f"key {KEY_TYPE}, removed_words long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class SubstringDedupRule:
    """Thresholds for detecting duplicate text.

    Text shorter than ``min_words`` words is ignored, since short lines repeat by chance or for good
    reason. A paragraph pair exactly at the ``similarity`` threshold is found with probability at least
    ``recall``, and more similar pairs almost surely. At most ``max_hashes`` MinHashes are used.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 64

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the longest bands that meet ``recall`` to minimise false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - math.pow(1 - self.similarity**rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )

    def to_sets(self, paragraphs: pa.Array) -> Ragged:
        """Return the set of distinct shingles for each paragraph."""
        return shingles(split_words(paragraphs).hashes, self.shingle_words).as_sets()

    def are_linked(
        self, sets: Ragged, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the set pairs that meet the Jaccard similarity threshold."""
        min_overlap = required_overlap(
            to_exact_fraction(self.similarity), sets.sizes[left] + sets.sizes[right]
        )
        return count_overlaps(sets, left, right) >= min_overlap


def remove_duplicate_spans(
    docs: DataFrame, rule: SubstringDedupRule = SubstringDedupRule()
) -> DataFrame:
    """Remove the spans of each ``text`` that also appear in a document with a smaller id.

    This covers paragraphs (lines) linked to an earlier one by shingle similarity, and exact matches
    of at least ``min_words`` consecutive words. Words are split on ASCII whitespace, with A-Z
    lowercased. Repeats confined to one document, and all other text, are preserved byte for byte.

    Adds or overwrites ``removed_words`` and ``removed_spans`` (``start`` and ``end`` as UTF-8 byte
    offsets into the original text). Every row is returned, even if all of its text is removed.
    Null and short texts are unchanged, and long texts are never truncated. Null ids sort last.
    Rows with the same id and text get the same result; other ties on id are broken by a hash of
    the text. Empty input produces empty output.
    """
    return flatten_row(
        _with_remaining_text(docs, rule),
        text=col("rest"),
        removed_words=coalesce("removed_words", lit(0)),
        removed_spans=coalesce("removed_spans", array()),
    )


def drop_duplicate_substrings(
    docs: DataFrame, rule: SubstringDedupRule = SubstringDedupRule()
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but add no columns and drop rows whose words are all removed.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    is_modified = col("removed_spans").isNotNull()
    updates = {"text": col("rest")}
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_modified, length).otherwise(col("row.n_chars"))
    return flatten_row(
        _with_remaining_text(docs, rule).where(~is_modified | col("rest").rlike(r"\S")),
        **updates,
    )


def _with_remaining_text(docs: DataFrame, rule: SubstringDedupRule) -> DataFrame:
    """Return each ``row`` with its removed spans and remaining text (``rest``)."""
    retained_sql = """zip_with(array_prepend(removed_spans.end, 0L),
                             array_append(removed_spans.start, bigint(octet_length(row.text))),
                             (start, end) -> string(substring(binary(row.text), start + 1, end - start)))"""
    remaining_text = expr(
        f"if(removed_spans IS NULL, row.text, array_join({retained_sql}, ''))"
    )
    return join_results(docs, _find_removals(docs, rule)).withColumn(
        "rest", remaining_text
    )


def _find_removals(docs: DataFrame, rule: SubstringDedupRule) -> MeasuredFrame:
    """Return the spans to remove from each document that contains duplicate text."""
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.stage(
            select_keyed_texts(docs).mapInArrow(
                partial(_profile_texts, rule, *rule.banding()), _PROFILE_SCHEMA
            )
        )
        paragraphs = profiles.frame.selectExpr("key", "inline(paragraphs)")
        distinct_paragraphs = workspace.stage(
            paragraphs.groupBy("digest").agg(
                expr("min(struct(key, start, end)) AS node"),
                first("size").alias("size"),
                first("bands").alias("bands"),
            )
        )
        collisions = workspace.stage(
            _find_band_collisions(distinct_paragraphs.frame)
        ).frame
        shared_anchors = checkpoint_with_metrics(
            find_shared_anchors(profiles.frame)
        ).frame

        # Fetch the candidate texts for both the paragraph and passage searches in one corpus scan.
        keys = (
            collisions.select("node.key").union(shared_anchors.select("key")).distinct()
        )
        candidate_keys = checkpoint_with_metrics(
            keys.orderBy("key").withColumn("serial", monotonically_increasing_id())
        )
        members = collisions.groupBy("node.key").agg(
            expr("collect_list(struct(node, high)) AS members")
        )
        candidate_docs = workspace.stage(
            join_texts(docs, candidate_keys)
            .join(shared_anchors, "key", "left")
            .join(members, "key", "left")
        ).frame

        duplicates = candidate_keys.frame.join(
            _find_duplicate_paragraphs(paragraphs, collisions, candidate_docs, rule),
            "key",
        ).drop("key")
        occurrences = candidate_docs.drop("members").join(
            find_first_occurrences(candidate_docs, rule.min_words), "serial", "left"
        )
        removals = occurrences.join(duplicates, "serial", "left").mapInArrow(
            partial(_plan_removals, rule), _REMOVAL_SCHEMA
        )
        return checkpoint_with_metrics(removals.where("removed_words > 0"))


def _find_band_collisions(distinct_paragraphs: DataFrame) -> DataFrame:
    """Return the paragraphs that share LSH ``bands``, with their collision count as ``centrality``.

    A paragraph's ``family`` is its largest band bucket, so even thousands of variants form few families.
    Each join on band has one materialised side, so adaptive query execution can split skewed partitions.
    """
    # Identify paragraphs by half of their digest to keep rows narrow in the joins on band.
    bands = distinct_paragraphs.selectExpr("digest.high", "explode(bands) AS band")
    shared_bands = checkpoint_with_metrics(
        bands.groupBy("band").count().where("count > 1")
    ).frame
    families = (
        bands.join(shared_bands, "band")
        .groupBy("high")
        .agg(
            expr("max(struct(count, band)).band AS family"),
            F.sum("count").alias("centrality"),
            collect_list("band").alias("bands"),
        )
    )
    return distinct_paragraphs.select("node", "digest", "digest.high", "size").join(
        families, "high"
    )


def _assign_blocks(collisions: DataFrame, spokes: MeasuredFrame) -> DataFrame:
    """Assign each paragraph a ``block`` and ``partners``: the blocks outside its star that share a band with it."""
    block_bands = with_blocks(with_stars(collisions, spokes)).selectExpr(
        "high", "block", "coalesce(star, 0) AS star", "explode(bands) AS band"
    )
    external_blocks = (
        block_bands.groupBy("band")
        .agg(
            collect_set("star").alias("stars"),
            expr("collect_set(struct(star, block)) AS blocks"),
        )
        .withColumn("star", explode("stars"))
        .selectExpr(
            "band",
            "star",
            "filter(blocks, it -> star = 0 OR it.star != star).block AS blocks",
        )
        .where("size(blocks) > 0")
    )
    partners = expr("array_distinct(flatten(collect_set(blocks))) AS partners")
    return (
        block_bands.join(
            checkpoint_with_metrics(external_blocks).frame, ["band", "star"]
        )
        .groupBy("high", "block")
        .agg(partners)
    )


def _links(
    collisions: DataFrame, candidate_docs: DataFrame, rule: SubstringDedupRule
) -> DataFrame:
    """Return enough verified edges (``node``, ``parent``) to connect all similar paragraphs that share a band."""
    members = candidate_docs.selectExpr(
        "binary(text) AS bytes", "inline(members)"
    ).selectExpr(
        "node",
        "high",
        "1L AS copies",
        "string(substring(bytes, int(node.start) + 1, int(node.end - node.start))) AS text",
    )
    spokes = find_spokes(collisions, members, rule.to_sets, rule.are_linked)
    block_members = members.join(
        broadcast_if_small(checkpoint_with_metrics(_assign_blocks(collisions, spokes))),
        "high",
    )
    tile_edges = link_tiles(block_members, rule.to_sets, rule.are_linked).select(
        "node", "parent"
    )
    star_edges = spokes.frame.selectExpr(
        "greatest(node, hub) AS node", "least(node, hub) AS parent"
    )
    return checkpoint_with_metrics(
        tile_edges.unionByName(star_edges).where("parent != node")
    ).frame


def _find_duplicate_paragraphs(
    paragraphs: DataFrame,
    collisions: DataFrame,
    candidate_docs: DataFrame,
    rule: SubstringDedupRule,
) -> DataFrame:
    """Return, per ``key``, the ``paragraphs`` whose connected component is rooted in an earlier document.

    Paragraphs with only exact duplicates can be omitted, since passage matching covers them.
    """
    roots = collisions.join(
        connected_components(_links(collisions, candidate_docs, rule)), "node", "left"
    )
    canonical_keys = checkpoint_with_metrics(
        roots.selectExpr("digest", "coalesce(root, node).key AS keeper")
    ).frame
    duplicates = paragraphs.join(canonical_keys, "digest").where("key != keeper")
    return duplicates.groupBy("key").agg(
        expr("collect_set(struct(start, end)) AS paragraphs")
    )


def _profile_texts(
    rule: SubstringDedupRule, bands: int, rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's anchors and its paragraphs with their MinHash bands."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        lines, text_indices = words.lines()
        long_lines = np.flatnonzero(lines.sizes >= rule.min_words)
        line_shingles = shingles(lines.take(long_lines), rule.shingle_words)
        positions = concat_ranges(
            np.zeros(len(long_lines), np.int64), line_shingles.sizes
        )
        text_starts = words.text.offsets[text_indices[long_lines]]
        fields = {
            "start": words.starts[lines.offsets[long_lines]] - text_starts,
            "end": words.ends[lines.offsets[long_lines + 1] - 1] - text_starts,
            "digest": set_digests(
                line_shingles.holding(line_shingles.values + mix64(positions))
            ),
            "size": line_shingles.sizes,
            "bands": minhash_bands(line_shingles, bands, rows).to_arrow(),
        }
        anchors = compute_anchors(words.hashes, rule.min_words)
        columns = [
            batch["key"],
            _group_by_text(fields, text_indices[long_lines], len(batch)),
            anchors.to_arrow(),
        ]
        yield pa.record_batch(columns, ["key", "paragraphs", "anchors"])


def _plan_removals(
    rule: SubstringDedupRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each text's duplicate windows and paragraphs into byte spans."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        shared_anchors, first_occurrences = (
            Ragged.from_arrow(batch[name]) for name in ("anchors", "first_with")
        )
        window_starts = find_duplicate_windows(
            words.hashes, rule.min_words, shared_anchors, first_occurrences
        )
        paragraphs = batch["paragraphs"]
        text_starts = np.repeat(
            words.text.offsets[:-1], paragraphs.value_lengths().fill_null(0).to_numpy()
        )
        paragraph_starts, paragraph_ends = (
            np.searchsorted(
                words.starts, text_starts + paragraphs.flatten().field(bound).to_numpy()
            )
            for bound in ("start", "end")
        )
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(coverage_deltas, np.append(window_starts, paragraph_starts), 1)
        np.add.at(
            coverage_deltas,
            np.append(window_starts + rule.min_words, paragraph_ends),
            -1,
        )
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        columns = [
            batch["key"],
            words.hashes.where(is_removed).sizes,
            _byte_spans(words, is_removed),
        ]
        yield pa.record_batch(columns, ["key", "removed_words", "removed_spans"])


def _byte_spans(words: Words, is_removed: np.ndarray) -> pa.ListArray:
    """Convert runs of removed words to byte spans, including the next whitespace byte unless that joins two lines."""
    continues_run = np.zeros(len(is_removed) + 1, bool)
    continues_run[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_run[words.hashes.offsets] = False
    starts = words.starts[is_removed & ~continues_run[:-1]]
    ends = words.ends[is_removed & ~continues_run[1:]]

    text_indices = np.searchsorted(words.text.offsets, starts, "right") - 1
    text_starts = words.text.offsets[text_indices]
    text_ends = words.text.offsets[text_indices + 1]
    at_line_start = (starts == text_starts) | (
        words.text.values[starts - 1] == ord("\n")
    )
    at_line_end = words.text.values.take(ends, mode="clip") == ord("\n")
    ends = np.minimum(ends + (at_line_start | ~at_line_end), text_ends)
    return _group_by_text(
        {"start": starts - text_starts, "end": ends - text_starts},
        text_indices,
        len(words.text),
    )


def _group_by_text(
    fields: dict, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group ``fields`` into one list of structs per text. ``text_indices`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), structs
    )
