"""Content and metadata feature views for co-training, and the calibrated classifier fitted on each view."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from comeback.functions.columns import quoted
from comeback.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from comeback.llm.batches import make_text_udf
from comeback.llm.quality_rules import extract_domain
from comeback.llm.words import dictionary_encode_words, hash_strings, split_words

WORD_BUCKETS = 128
METADATA_VALUES = 256

# Classes for the byte frequency features. All remaining bytes share one extra class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)

_QUANTIZATION_LEVELS = 255


def content_features(text: Column) -> Column:
    """Compute byte class frequencies, repetition statistics and a hashed bag of words over the full text.

    Each feature is a fraction quantized to one byte. Returns null for text with no words.
    """
    return make_text_udf(_compute_content_features, "binary")(text)


def metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a feature key, bucketing numbers by magnitude and reducing URLs to their host."""

    def bucketize(name: str) -> Column:
        value = F.col(quoted(name))
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return extract_domain(value)

    return F.array(
        *(F.xxhash64(F.lit(name), bucketize(name)) for name in columns)
    ).cast("array<bigint>")


def _compute_content_features(texts: pa.Array) -> pa.Array:
    byte_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES):
        byte_class[list(characters.encode())] = class_id
    data, byte_offsets = flatten_binary_array(texts)
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary, word_ids = dictionary_encode_words(words.cast(pa.binary()))
    row_ids = offsets_to_segment_ids(offsets)
    lengths = pc.binary_length(words).to_numpy()
    n_words = np.diff(offsets)

    # Build per-text keys for each word and the bigram ending at it. A text's first word has no predecessor.
    word_keys = row_ids * len(vocabulary) + word_ids
    prev_word_ids = np.where(
        np.diff(row_ids, prepend=-1) == 0, np.roll(word_ids, 1), len(vocabulary)
    )
    counts = [
        *_count_repeats(word_keys, row_ids, len(texts)),
        *_count_repeats(
            word_keys * (len(vocabulary) + 1) + prev_word_ids, row_ids, len(texts)
        ),
        sums(prev_word_ids == word_ids, offsets),
        sums(lengths <= 3, offsets),
        sums(lengths >= 20, offsets),
    ]
    features = np.column_stack(
        [
            np.sqrt(
                _relative_frequencies(
                    byte_class.take(data), len(BYTE_CLASSES) + 1, byte_offsets
                )
            ),
            # Downweight the bag of words, which is less informative than the other features.
            np.sqrt(
                _relative_frequencies(
                    (hash_strings(vocabulary) % WORD_BUCKETS).astype(np.int64)[
                        word_ids
                    ],
                    WORD_BUCKETS,
                    offsets,
                )
            )
            / 4,
            *(count / (n_words + 4) for count in counts),
        ]
    )
    quantized = np.rint(features * _QUANTIZATION_LEVELS).astype(np.uint8)
    return pc.if_else(
        n_words > 0,
        to_binary_array(
            quantized.ravel(), np.arange(len(quantized) + 1) * quantized.shape[1]
        ),
        None,
    )


def _relative_frequencies(
    categories: np.ndarray, n_categories: int, offsets: np.ndarray
) -> np.ndarray:
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_categories + categories,
        minlength=(len(offsets) - 1) * n_categories,
    )
    return counts.reshape(-1, n_categories) / np.maximum(np.diff(offsets), 1)[:, None]


def _count_repeats(
    keys: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and maximum per-key repeat counts for each row. Keys must increase with the row id."""
    boundaries = run_offsets(np.sort(keys))
    run_rows = row_ids[boundaries[:-1]]
    repeats = np.diff(boundaries) - 1
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return np.bincount(run_rows, repeats, n_rows), max_repeats


class ViewModel(NamedTuple):
    """Linear model of calibrated log-odds for one view. `vocabulary` holds the feature keys of a metadata view."""

    coefficients: np.ndarray
    vocabulary: np.ndarray | None

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds of label 1 given this view's features, or null where the features are null."""

        def score_batch(batch: pa.Array) -> pa.Array:
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(batch))
            if not is_null.all():
                scores[~is_null] = (
                    _build_design_matrix(batch.drop_null(), self.vocabulary)
                    @ self.coefficients
                )
            return pa.array(scores, mask=is_null)

        return F.arrow_udf(score_batch, "double")(features)


def fit_view(
    features: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    n_labeled: int,
    l2: float,
) -> ViewModel:
    """Fit a logistic regression and calibrate it on the first `n_labeled` rows, which have ground-truth labels.

    Calibration uses Platt scaling on leave-one-out margins, approximated with a single Newton step (Rad and
    Maleki, 2020), so no holdout set is needed. An uninformative view yields a constant model that predicts the
    class prior.
    """
    vocabulary = None
    if pa.types.is_list(features.type):
        keys, counts = np.unique(features.flatten().to_numpy(), return_counts=True)
        vocabulary = np.sort(keys[np.argsort(-counts, kind="stable")[:METADATA_VALUES]])
    design = _build_design_matrix(features, vocabulary)
    coefficients, hessian = _fit_logistic(design, labels, weights, l2)

    design = design[:n_labeled]
    labels = labels[:n_labeled]
    margins = design @ coefficients
    probabilities = _sigmoid(margins)
    leverage = (design @ np.linalg.inv(hessian) * design).sum(axis=1)
    loo_margins = margins + leverage * (probabilities - labels) / (
        1 - leverage * probabilities * (1 - probabilities)
    )

    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (n_labeled - n_positive + 2),
    )
    (slope, intercept), _ = _fit_logistic(
        np.column_stack([loo_margins, np.ones(n_labeled)]),
        targets,
        np.ones(n_labeled),
        1e-3,
    )
    if slope <= 0:
        slope = 0.0
        intercept = np.log(n_positive / (n_labeled - n_positive))
    return ViewModel(
        np.append(slope * coefficients[:-1], slope * coefficients[-1] + intercept),
        vocabulary,
    )


def _build_design_matrix(
    features: pa.Array, vocabulary: np.ndarray | None
) -> np.ndarray:
    """Convert features to a design matrix with the intercept as the last column."""
    if vocabulary is None:
        matrix = (
            flatten_binary_array(features)[0].reshape(len(features), -1)
            / _QUANTIZATION_LEVELS
        )
    else:
        keys = features.flatten().to_numpy().reshape(len(features), -1)
        matrix = (keys[:, :, None] == vocabulary).any(axis=1)
    return np.column_stack([matrix, np.ones(len(features))])


def _fit_logistic(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and Hessian at the optimum, using Newton's method with backtracking line search."""
    penalty = np.append(np.full(design.shape[1] - 1, l2), 1e-6)

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    while True:
        probabilities = _sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - targets)) + penalty * coefficients
        )
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        hessian = weighted_design.T @ weighted_design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefficients)
        if gradient @ step < 1e-8 * (1 + current_loss):
            return coefficients, hessian
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
