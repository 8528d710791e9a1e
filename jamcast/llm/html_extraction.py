"""Extract the main text of web pages by classifying text blocks (based on Kohlschütter et al. 2010).

A decision tree classifies each block using its own and its neighbours' word count and link density,
plus features of the enclosing markup. The tree has a few dozen nodes and runs in the task that parses
the page, so extraction needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, xxhash64

from jamcast.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from jamcast.llm.html_examples import generate_example_pages
from jamcast.llm.ragged import chunk_slices
from jamcast.llm.words import SLICE_BYTES, to_utf8_bytes


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node for classifying blocks. A leaf has no children and predicts ``is_main``."""

    is_main: bool
    feature: int = 0
    threshold: float = 0.0
    below: Self | None = None
    above: Self | None = None

    @classmethod
    def train(
        cls,
        pages: Iterable[tuple[str, str]],
        max_depth: int = 9,
        min_samples_leaf: int = 6,
    ) -> Self:
        """Train on ``(html, main_text)`` pairs. A block is labelled positive if it matches a line of the main text."""
        features, labels = [], []
        for html, main_text in pages:
            blocks, main_lines = extract_text_blocks(html), set(main_text.split("\n"))
            features += block_features(blocks)
            labels += [block.text in main_lines for block in blocks]
        if not labels:
            raise ValueError("the labelled pages hold no text")
        return _grow_tree(
            np.array(features, float), np.array(labels), max_depth, min_samples_leaf
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature rows classified as main text."""
        predictions = np.full(len(features), self.is_main)
        if self.below and len(features):
            left_mask = features[:, self.feature] <= self.threshold
            predictions[left_mask], predictions[~left_mask] = self.below.predict(
                features[left_mask]
            ), self.above.predict(features[~left_mask])
        return predictions


def fit_block_tree(labelled_df: DataFrame, max_pages: int = 2000) -> BlockTree:
    """Train the block classifier on up to ``max_pages`` rows of ``html`` and its main ``text``."""
    valid_df = labelled_df.select("html", "text").dropna()
    return BlockTree.train(
        valid_df.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. By default the tree is trained on ``generate_example_pages``.

    Pages that are null, empty or have no main text yield an empty string. Malformed HTML is parsed on
    a best-effort basis. Every input row produces one output row, including duplicates. Existing ``text``
    and ``n_chars`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    tree = tree or BlockTree.train(generate_example_pages())

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        chunks = (
            html[row_slice].to_pylist()
            for row_slice in chunk_slices(to_utf8_bytes(html).offsets, SLICE_BYTES)
        )
        return pa.array(
            [text for chunk in chunks for text in _extract_page_texts(tree, chunk)],
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _extract_page_texts(tree: BlockTree, pages: list[str | None]) -> Iterator[str]:
    blocks_per_page = [extract_text_blocks(html or "") for html in pages]
    features = np.array(
        [row for blocks in blocks_per_page for row in block_features(blocks)], float
    )
    predictions = iter(tree.predict(features.reshape(-1, len(FEATURES))).tolist())
    for blocks in blocks_per_page:
        yield "\n".join(
            block.text for block in compress(blocks, islice(predictions, len(blocks)))
        )


def _grow_tree(
    features: np.ndarray,
    labels: np.ndarray,
    remaining_depth: int,
    min_samples_leaf: int,
) -> BlockTree:
    """Split recursively to minimize Gini impurity until a node is pure, too small or at the depth limit."""
    leaf = BlockTree(is_main=bool(labels.mean() >= 0.5))
    if remaining_depth == 0 or labels.all() or not labels.any():
        return leaf
    splits = [
        (*_find_best_split(values, labels, min_samples_leaf), feature)
        for feature, values in enumerate(features.T)
    ]
    impurity, threshold, feature = min(splits)
    if np.isinf(impurity):
        return leaf
    left_mask = features[:, feature] <= threshold
    left, right = (
        _grow_tree(features[mask], labels[mask], remaining_depth - 1, min_samples_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return (
        left
        if left == right
        else BlockTree(leaf.is_main, feature, threshold, left, right)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the lowest-impurity split on a single feature."""
    order = np.argsort(values)
    values = values[order]
    left_positives = np.cumsum(labels[order])[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    right_positives = labels.sum() - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    best_index = impurity.argmin()
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
