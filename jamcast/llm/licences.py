"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams predicts each paragraph's licence family,
or ``unknown`` for any other text. The temperature and the ``unknown`` bias are calibrated on
held-out paragraphs. A prediction is confirmed if the paragraph also contains most bigrams of one of
that family's templates. The model is small and scanning needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from random import Random
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    when,
    xxhash64,
)

from jamcast.llm.licence_notices import (
    SUFFIXES,
    GRANTS,
    HARD_NEGATIVES,
    PREFIXES,
    TEMPLATES,
)
from jamcast.llm.ragged import Ragged, chunk_slices
from jamcast.llm.words import (
    SLICE_BYTES,
    WHITE_SPACE_AND_PUNCTUATION,
    shingles,
    split_words,
    to_utf8_bytes,
)

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *TEMPLATES)
MIN_TEMPLATE_SHARE = 0.6
MAX_EXAMPLE_CHARS = 4000

_PREFILTER_SIZE = 1 << 18
_NOTICES_TYPE = "array<struct<paragraph: long, family: string, probability: double, template_share: double>>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. ``weights`` has a row per n-gram hash in the sorted ``vocabulary`` and a column per class."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        examples: Sequence[tuple[str, str]],
        background: Sequence[str] = (),
        seed: int = 0,
    ) -> Self:
        """Train on (paragraph, label) pairs, with ``background`` paragraphs as negative examples.

        The vocabulary is built from ``examples`` only. 20% of all rows are held out for calibration.
        """
        rng = Random(seed)
        vocabulary = np.unique(
            np.concatenate(
                [ng.values for ng in _ngrams(_hash_words([t for t, _ in examples]))]
            )
        )
        # Augment half of the examples with background text, so surrounding text doesn't outweigh a notice.
        rows = [
            (f"{rng.choice(background)} {text}", label)
            for text, label in examples[::2]
            if background
        ]
        rows += [*examples, *[(text, UNKNOWN) for text in background]]
        rng.shuffle(rows)

        untrained = cls(vocabulary, np.empty(0), np.empty(0))
        feature_indices = untrained.known_ngrams(
            _hash_words([text for text, _ in rows])
        )
        features = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
        features[feature_indices.rows, feature_indices.values] = features[:, -1] = 1
        labels = np.array([CLASSES.index(label) for _, label in rows])
        holdout_size = len(rows) // 5

        weights = _fit_logistic_regression(
            features[holdout_size:], labels[holdout_size:]
        )
        logit_scale, unknown_bias = _calibrate(
            features[:holdout_size] @ weights, labels[:holdout_size]
        )
        weights *= logit_scale
        weights[-1, 0] += unknown_bias
        return replace(untrained, weights=weights[:-1], bias=weights[-1])

    def known_ngrams(self, paragraphs: Ragged) -> Ragged:
        """Return the distinct vocabulary indices of the n-grams in each paragraph of word hashes."""
        vocab_size = len(self.vocabulary)
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[self.vocabulary.view(np.int64) & (_PREFILTER_SIZE - 1)] = True
        flat_indices = []
        for ngrams in _ngrams(paragraphs):
            candidates = ngrams.where(
                prefilter[ngrams.values.view(np.int64) & (_PREFILTER_SIZE - 1)]
            )
            indices = np.searchsorted(self.vocabulary, candidates.values).clip(
                max=vocab_size - 1
            )
            flat_indices.append(
                (candidates.rows * vocab_size + indices)[
                    self.vocabulary[indices] == candidates.values
                ]
            )
        rows, indices = np.divmod(np.sort(np.concatenate(flat_indices)), vocab_size)
        return Ragged.of_sizes(
            indices, np.bincount(rows, minlength=len(paragraphs))
        ).without_runs()

    def probabilities(self, paragraphs: Ragged) -> np.ndarray:
        """Return the class probabilities for each paragraph of word hashes, in ``CLASSES`` order."""
        feature_indices = self.known_ngrams(paragraphs)
        return _softmax(
            feature_indices.holding(self.weights[feature_indices.values]).reduce(np.add)
            + self.bias
        )


def generate_notice_examples(
    variants: int = 24, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate labelled variants of each template and hard negative, with random grants, prefixes and suffixes."""
    rng = Random(seed)
    labelled = [
        (text, family)
        for family, texts in (TEMPLATES | {UNKNOWN: HARD_NEGATIVES}).items()
        for text in texts
    ]
    examples = []
    for (text, label), _ in product(labelled, range(variants)):
        # A "rights reserved" prefix is itself a notice unless a licence follows it, so skip it for negatives.
        prefix = rng.choice(
            [p for p in PREFIXES if label != UNKNOWN or "reserved" not in p]
        )
        reworded = text.replace(GRANTS[0], rng.choice(GRANTS))
        examples.append((f"{prefix} {reworded} {rng.choice(SUFFIXES)}".strip(), label))
    return examples


def fit_licence_model(
    docs: DataFrame, max_background: int = 1500, seed: int = 0
) -> LicenceModel:
    """Train on ``generate_notice_examples``, with sampled corpus paragraphs as ``unknown`` examples.

    Samples at most ``max_background`` paragraphs of at most ``MAX_EXAMPLE_CHARS`` characters, each
    from a different document. Paragraphs that resemble a template are excluded.
    """
    sample_hash = xxhash64(lit(seed), "text")
    lines = split("text", "\n")
    sampled_docs = docs.where(
        pmod(sample_hash, lit(max(docs.count(), 1))) < max_background
    )
    sampled_lines = sampled_docs.select(
        get(lines, pmod(F.hash("text"), size(lines))).alias("line")
    )
    valid_lines = sampled_lines.where(
        length("line").between(1, MAX_EXAMPLE_CHARS)
    ).distinct()
    paragraphs = [
        row.line
        for row in valid_lines.orderBy(xxhash64("line")).limit(max_background).collect()
    ]

    templates = list(chain(*_template_bigrams().values()))
    shares = [
        _max_template_share(bigrams, templates)
        for bigrams in shingles(_hash_words(paragraphs), 2)
    ]
    background = [
        text for text, share in zip(paragraphs, shares) if share < MIN_TEMPLATE_SHARE
    ]
    return LicenceModel.train(generate_notice_examples(seed=seed), background, seed)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_template_share: float = MIN_TEMPLATE_SHARE
) -> DataFrame:
    """Classify every paragraph (a line containing words) of ``text``, without truncation.

    Adds ``notices``, with an entry for each paragraph that is more likely a notice than not: the 0-based
    ``paragraph`` index, the predicted ``family``, its ``probability``, and ``template_share``, the fraction
    of the closest template's bigrams found in the paragraph. Also adds ``licence``: the most restrictive
    confirmed family, ``unknown`` if no notice is confirmed, or null if there are no notices.

    Null or blank text has no notices. Each row is returned once and classified by its text alone.
    Existing columns with these two names are overwritten. Empty input produces empty output.
    """

    @arrow_udf(_NOTICES_TYPE)
    def detect_notices_udf(texts: pa.Array) -> pa.Array:
        templates = _template_bigrams()
        slices = chunk_slices(to_utf8_bytes(texts).offsets, SLICE_BYTES)
        return pa.array(
            [
                notices
                for chunk in slices
                for notices in _detect_notices(model, templates, texts[chunk])
            ],
            pa.list_(_NOTICE_ARROW_TYPE),
        )

    confirmed = F.filter(
        "notices", lambda notice: notice["template_share"] >= min_template_share
    )
    most_restrictive = get(
        array_intersect(lit(list(TEMPLATES)), confirmed["family"]), 0
    )
    licence = when(size("notices") > 0, coalesce(most_restrictive, lit(UNKNOWN)))
    return docs.withColumn("notices", detect_notices_udf("text")).withColumn(
        "licence", licence
    )


def _detect_notices(
    model: LicenceModel, templates: dict[str, list[set]], texts: pa.Array
) -> list[list[tuple]]:
    paragraphs, doc_indices = split_words(texts, WHITE_SPACE_AND_PUNCTUATION).lines()
    probabilities = model.probabilities(paragraphs)
    candidates = np.flatnonzero(probabilities[:, 0] < 0.5)
    positions_in_doc = candidates - np.searchsorted(
        doc_indices, doc_indices[candidates]
    )
    notices = [[] for _ in range(len(texts))]
    for index, position, bigrams in zip(
        candidates, positions_in_doc.tolist(), shingles(paragraphs.take(candidates), 2)
    ):
        class_id = 1 + probabilities[index, 1:].argmax()
        share = _max_template_share(bigrams, templates[CLASSES[class_id]])
        notices[doc_indices[index]].append(
            (position, CLASSES[class_id], float(probabilities[index, class_id]), share)
        )
    return notices


def _hash_words(paragraphs: Sequence[str]) -> Ragged:
    return split_words(
        pa.array(paragraphs, pa.string()), WHITE_SPACE_AND_PUNCTUATION
    ).hashes


def _ngrams(paragraphs: Ragged) -> Iterator[Ragged]:
    yield paragraphs
    yield shingles(paragraphs, 2)


def _template_bigrams() -> dict[str, list[set]]:
    return {
        family: [set(row.tolist()) for row in shingles(_hash_words(texts), 2)]
        for family, texts in TEMPLATES.items()
    }


def _max_template_share(bigrams: np.ndarray, templates: list[set]) -> float:
    bigram_set = set(bigrams.tolist())
    return max(len(template & bigram_set) / len(template) for template in templates)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, steps: int = 200, l2_penalty: float = 1e-4
) -> np.ndarray:
    """Minimise the L2-regularised log loss using gradient descent with momentum."""
    targets = np.eye(len(CLASSES), dtype=np.float32)[labels]
    weights = np.zeros((features.shape[1], len(CLASSES)), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(steps):
        gradient = (
            features.T @ (_softmax(features @ weights) - targets) / len(labels)
            + l2_penalty * weights
        )
        velocity = 0.95 * velocity - gradient
        weights += velocity
    return weights


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and ``unknown`` bias that minimise the held-out log loss.

    Labels are smoothed as in Platt scaling; otherwise separable data would push probabilities to 0 or 1.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(CLASSES))[labels] * (1 - smoothing) + smoothing / len(CLASSES)

    def log_loss(params: tuple[float, float]) -> float:
        calibrated = logits * params[0] + params[1] * (np.arange(len(CLASSES)) == 0)
        return -(targets * np.log(_softmax(calibrated))).sum()

    return min(product(np.geomspace(0.5, 3, 12), np.linspace(-2, 2, 9)), key=log_loss)
