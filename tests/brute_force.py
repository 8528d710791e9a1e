"""Brute-force nearest-neighbour search, used as a reference in tests."""

import numpy as np
import pandas as pd

TIE_TOLERANCE = 1e-12


def cosine_similarity_matrix(queries: pd.DataFrame, corpus: pd.DataFrame) -> np.ndarray:
    """Return pairwise cosine similarities between two id-indexed vector tables, with -inf for self-matches."""

    def l2_normalise(vectors: pd.DataFrame) -> np.ndarray:
        norms = np.linalg.norm(vectors.to_numpy(), axis=1, keepdims=True)
        return vectors.to_numpy() / np.where(norms > 0, norms, 1)

    similarities = l2_normalise(queries) @ l2_normalise(corpus).T
    self_indices = corpus.index.get_indexer(queries.index)
    similarities[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    return similarities


def assert_exact_top_k(
    actual: pd.DataFrame, queries: pd.DataFrame, corpus: pd.DataFrame, k=3
):
    """Assert that ``actual`` has each query's top k matches in order, with identical vectors by ascending id."""
    corpus = corpus.sort_index()
    scores = cosine_similarity_matrix(queries, corpus)
    top_k = -np.sort(-scores, axis=1)[:, :k]
    assert len(actual) == np.isfinite(top_k).sum()
    assert not actual.duplicated(["id", "match_id"]).any()
    assert not actual.duplicated(["id", "match_rank"]).any()

    actual = actual.sort_values(["id", "match_rank"])
    rows = queries.index.get_indexer(actual.id)
    columns = corpus.index.get_indexer(actual.match_id)
    np.testing.assert_allclose(
        scores[rows, columns],
        top_k[rows, actual.match_rank - 1],
        atol=TIE_TOLERANCE,
        rtol=0,
    )
    np.testing.assert_allclose(
        actual.similarity, scores[rows, columns], atol=0.0005 + TIE_TOLERANCE, rtol=0
    )

    vector_ids = np.unique(corpus.to_numpy() + 0.0, axis=0, return_inverse=True)[1]
    for row, column in zip(rows, columns):
        skipped_ties = (vector_ids[:column] == vector_ids[column]) & np.isfinite(
            scores[row, :column]
        )
        assert (
            not skipped_ties.any()
        ), f"{queries.index[row]} skips a smaller id of the same vector"
        scores[row, column] = -np.inf
