"""Tests for the Jaccard similarity join, its filters and connected components against brute-force references."""

from collections import Counter
from fractions import Fraction
from itertools import chain, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamcast.llm import queries, queries_sql
from jamcast.llm.components import connected_components
from jamcast.llm.jaccard_join import (
    PrefixFilter,
    drop_near_duplicates,
    jaccard_clusters,
)
from jamcast.llm.ragged import Ragged
from jamcast.llm.words import shingles, split_words
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, replace_random_words, generate_words
from tests.support import assert_same_rows


def brute_force_clusters(
    texts: list[str], threshold_pct: int, shingle_size: int
) -> list[tuple]:
    shingle_sets = [
        corpus.shingle_set(corpus.words_of(text), shingle_size) for text in texts
    ]
    pairs = corpus.find_similar_pairs(shingle_sets, threshold_pct)
    degrees = Counter(chain(*pairs))
    roots = corpus.label_connected_components(len(shingle_sets), pairs)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def generate_mixed_texts() -> list[str]:
    """Generate near-duplicates, a chain of incremental edits, exact duplicates, boilerplate and short texts."""
    rng = Random(0)
    base_words = generate_words(1, 150)
    edit_chain = [generate_words(2, 120)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    near_duplicates = [
        replace_random_words(base_words, seed, seed % 4)[: 150 - seed % 7]
        for seed in range(100)
    ]
    boilerplate_docs = [
        generate_words(3, 30) + generate_words(100 + seed, seed % 6)
        for seed in range(30)
    ]
    short_docs = [rng.choices("ab", k=rng.randint(0, 12)) for _ in range(80)]
    texts = [
        " ".join(words)
        for words in near_duplicates
        + edit_chain
        + boilerplate_docs
        + short_docs
        + [generate_words(4, 50)] * 40
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAé \n\t\0 ", max_size=40), max_size=6),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_overlap(texts, shingle_size):
    sliced_texts = pa.array(["not this", *texts], pa.string())[1:]
    hash_sets = [
        set(row.tolist())
        for row in shingles(split_words(sliced_texts).hashes, shingle_size).as_sets()
    ]
    shingle_sets = [
        corpus.shingle_set(corpus.words_of(text), shingle_size) for text in texts
    ]
    assert [[len(a & b) for b in hash_sets] for a in hash_sets] == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=2, max_size=9),
    st.integers(30, 100),
)
def test_filters_retain_all_similar_pairs(shingle_sets, threshold_pct):
    sorted_sets = Ragged.of_sizes(
        np.array(list(chain(*map(sorted, shingle_sets))), np.uint64),
        list(map(len, shingle_sets)),
    )
    left, right = np.triu_indices(len(shingle_sets), 1)
    is_linked = PrefixFilter(Fraction(threshold_pct, 100), 1, None).are_linked(
        sorted_sets, left, right
    )
    assert list(zip(left[is_linked], right[is_linked])) == corpus.find_similar_pairs(
        shingle_sets, threshold_pct
    )


def test_clusters_match_brute_force(spark):
    texts = generate_mixed_texts()
    clusters_df = jaccard_clusters(create_documents_df(spark, list(enumerate(texts))))
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        texts, 80, 5
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc = generate_words(1, 120_000)
    short_doc = generate_words(2, 12)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\twords"),
        (5, "two\twords"),
        (6, "É"),
    ]
    rows += [
        (7, "é"),
        (None, "two words"),
        (None, "alone"),
        (8, long_doc),
        (9, long_doc[:-9]),
        (10, long_doc[:60_000]),
    ]
    rows += [(11, short_doc), (12, short_doc[:11]), (13, short_doc[2:])]
    clusters_df = jaccard_clusters(
        corpus.with_conflicting_columns(create_documents_df(spark, rows)), 0.9, 3
    )
    assert Counter(map(tuple, clusters_df.collect())) == Counter(
        [
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 1, 4, 3),
            (5, 1, 4, 3),
            (5, 1, 4, 3),
            (6, 1, 6, 0),
        ]
        + [
            (7, 1, 7, 0),
            (None, 1, 4, 3),
            (None, 1, None, 0),
            (8, 119_998, 8, 1),
            (9, 119_989, 8, 1),
        ]
        + [(10, 59_998, 10, 0), (11, 10, 11, 1), (12, 9, 11, 1), (13, 8, 13, 0)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = generate_words(1, 200)
    rows = [
        (7, words),
        (3, replace_random_words(words, 1, 1)),
        (None, words),
        (4, "same"),
        (4, "same"),
        (4, "other"),
        (5, None),
    ]
    docs_df = corpus.with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 4, 5]
    corpus.assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_clusters(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_clusters(create_documents_df(spark, []), similarity=0)


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain_nodes = Random(1).sample(range(24), 24)
    edges = [*pairwise(chain_nodes), *[(99, leaf) for leaf in range(30, 99)]]
    edges_df = corpus.create_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        node=pa.int64(),
        parent=pa.int64(),
    )
    expected = {
        node: root
        for node, root in enumerate(corpus.label_connected_components(100, edges))
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_corpus_sql(queries_sql.NEAR_DUPLICATE_CLUSTERS, sample_dir)
    assert_same_rows(queries.near_duplicate_clusters(spark, sample_dir), expected)
