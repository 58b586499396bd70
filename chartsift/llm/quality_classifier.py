"""Grade documents by ordinal regression on hashed text features.

Uses a cumulative link model (McCullagh, "Regression models for ordinal data", 1980): one weight vector gives
each text a latent score, and the probability of a grade above the k-th is ``sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartsift.llm.arrays import Words, rebatch_by_bytes
from chartsift.llm.documents import select_texts, get_column_type, sanitize_text
from chartsift.llm.sampling import training_sample

# Translation table for word shape features: "Buy 2 NOW!!" becomes "Aaa 0 AAA!!".
_SHAPE_BYTES = bytes.maketrans(
    bytes(
        [
            *range(ord("a"), ord("z") + 1),
            *range(128, 256),
            *range(ord("A"), ord("Z") + 1),
            *b"0123456789",
        ]
    ),
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10,
)
_STEM_BYTES = (5, 7)
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Added to the word count when normalizing feature counts, so a single word cannot dominate a short text.
_DAMPING_WORDS = 20
_BATCH_BYTES = 1 << 18
_THRESHOLD_RATE = 0.3


class Features(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per text."""

    texts: int
    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, hash_bits: int) -> Features:
        """Hash each word, its stems and its suffix shape. Consecutive repeats of a word are zeroed before hashing."""
        words = Words.of(texts)
        word_counts = np.diff(words.text_offsets)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
        lengths = words.ends - words.starts
        prefix = _bytes_at(words.folded, words.starts, lengths)
        suffix = _bytes_at(
            words.folded, np.maximum(words.starts, words.ends - 8), lengths
        )
        word_hash = _mix_hash(_mix_hash(prefix) + lengths.astype(np.uint64)) ^ suffix

        shape_table = np.frombuffer(_SHAPE_BYTES, np.uint8)
        suffix_shape = shape_table[
            _bytes_at(words.original, words.ends - 2, 4).view(np.uint8)
        ].view(np.uint64)
        repeat_idx = (
            np.flatnonzero((word_hash[1:] == word_hash[:-1]) & (row[1:] == row[:-1]))
            + 1
        )
        word_hash[repeat_idx] = prefix[repeat_idx] = suffix_shape[repeat_idx] = 0

        groups = [
            word_hash,
            suffix_shape,
            *(prefix & np.uint64((1 << 8 * length) - 1) for length in _STEM_BYTES),
        ]
        hashes = np.concatenate(
            [
                _mix_hash(_mix_hash(values) + np.uint64(salt))
                for salt, values in enumerate(groups)
            ]
        )
        row = np.tile(row, len(groups))
        scale = (1 / (word_counts + _DAMPING_WORDS)).astype(np.float32)
        return cls(
            len(texts),
            row,
            (hashes >> np.uint64(64 - hash_bits)).astype(np.int32),
            scale[row],
        )

    def compacted(self) -> Features:
        """Return the matrix with duplicate entries summed, leaving one per text and bucket."""
        keys, inverse = np.unique(
            self.bucket.astype(np.int64) << 32 | self.row, return_inverse=True
        )
        value = np.bincount(inverse, self.value).astype(np.float32)
        return Features(
            self.texts, keys.astype(np.int32), (keys >> 32).astype(np.int32), value
        )

    def renumbered(self, bucket_map: np.ndarray) -> Features:
        """Return the matrix with buckets reindexed by ``bucket_map``, dropping those mapped to a negative index."""
        is_selected = bucket_map[self.bucket] >= 0
        return Features(
            self.texts,
            self.row[is_selected],
            bucket_map[self.bucket[is_selected]],
            self.value[is_selected],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.bucket] * self.value, self.texts)


@dataclass(frozen=True)
class OrdinalModel:
    grades: np.ndarray
    # One weight per hash bucket, shared by all grades.
    weights: np.ndarray
    # Ascending cut points, one between each pair of adjacent grades.
    thresholds: np.ndarray

    def features(self, texts: pa.Array) -> Features:
        return Features.of(texts, len(self.weights).bit_length() - 1)

    def chances(self, features: Features) -> np.ndarray:
        """Return the predicted probability of each grade for each text."""
        return -np.diff(
            _tail_probabilities(features.times(self.weights), self.thresholds)
        )[:, : len(self.grades)]


def train_ordinal_model(
    rated_docs: DataFrame,
    *,
    grade_column: str = "grade",
    sample_rows: int = 9000,
    sample_bytes: int = 20 << 20,
    hash_bits: int = 20,
    min_chi_square: float = 15.0,
    steps: int = 2500,
) -> OrdinalModel:
    """Fit a model on rows with ``text`` and a numeric grade, sampled down to ``sample_rows`` and ``sample_bytes``.

    Only buckets whose chi-square statistic against the grade exceeds ``min_chi_square`` get a weight, which avoids
    overfitting to rare words. The likelihood is then maximized with ``steps`` mini-batch AdaGrad updates, with
    rows reweighted to match the grade distribution of the full input. Rows with a null grade are ignored.
    """
    labelled = rated_docs.select(
        F.col(grade_column).cast("double").alias("label"), sanitize_text().alias("text")
    )
    sample = training_sample(labelled.dropna(subset="label"), sample_rows, sample_bytes)
    grades = np.unique(sample["label"].to_numpy())
    weights = np.zeros(1 << hash_bits, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, weights, np.empty(0))

    batches = [
        _Batch(
            Features.of(record_batch["text"], hash_bits).compacted(),
            np.searchsorted(grades, record_batch["label"].to_numpy()),
            record_batch["weight"].to_numpy(),
        )
        for record_batch in rebatch_by_bytes([sample], _BATCH_BYTES)
    ]
    selected_buckets, log_ratios = _select_buckets(
        batches, len(grades), len(weights), min_chi_square
    )
    bucket_map = np.full(len(weights), -1, np.int32)
    bucket_map[selected_buckets] = np.arange(len(selected_buckets))
    batches = [
        batch._replace(features=batch.features.renumbered(bucket_map))
        for batch in batches
    ]
    weights[selected_buckets], thresholds = _maximise_likelihood(
        batches, len(grades), log_ratios**2, steps
    )
    return OrdinalModel(grades, weights, thresholds)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, *, min_grade: float, min_prob: float = 0.5
) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least ``min_prob``.
    Text that is null or has no words has no features, so it gets the baseline prediction but is never kept.
    A model trained without labels returns null estimates and keeps every text containing a word. Rows with null or
    duplicate ids each produce a row, other columns are ignored, and empty input returns no rows.
    """

    def grade_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = model.features(batch["text"])
            probs = model.chances(features)
            tail_prob = probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
            null_mask = np.full(len(batch), not len(model.grades))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": pa.array(probs @ model.grades, mask=null_mask),
                    "tail_probability": pa.array(tail_prob, mask=null_mask),
                    "kept": ((tail_prob >= min_prob) | null_mask)
                    & (np.bincount(features.row, minlength=len(batch)) > 0),
                }
            )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, expected_grade double, tail_probability double, kept boolean"
    return select_texts(docs).mapInArrow(grade_partition, schema)


class _Batch(NamedTuple):
    features: Features
    rank: np.ndarray
    weight: np.ndarray


def _select_buckets(
    batches: list[_Batch], num_grades: int, num_buckets: int, min_chi_square: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that pass a chi-square test, and the log ratio of their most to least associated grade."""
    observed = np.zeros((num_grades, num_buckets), np.float32)
    for features, rank, _ in batches:
        np.add.at(observed, (rank[features.row], features.bucket), 1)
    expected = np.outer(
        observed.sum(axis=1) / max(observed.sum(), 1), observed.sum(axis=0)
    )
    selected = np.flatnonzero(
        ((observed - expected) ** 2 / (expected + 0.5)).sum(axis=0) > min_chi_square
    )
    return selected, np.ptp(
        np.log((observed[:, selected] + 1) / (expected[:, selected] + 1)), axis=0
    )


def _maximise_likelihood(
    batches: list[_Batch], num_grades: int, learning_rates: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with AdaGrad. Thresholds are learned as the first plus log gaps to stay ordered."""
    parameters = np.zeros(len(learning_rates) + num_grades - 1)
    weights, spacing = np.split(parameters, [len(learning_rates)])
    learning_rates = np.append(learning_rates, np.full(num_grades - 1, _THRESHOLD_RATE))
    squared_grad_sum = np.full(len(parameters), 1e-8)

    def get_thresholds() -> np.ndarray:
        return np.cumsum([spacing[0], *np.exp(spacing[1:])])

    for features, rank, sample_weight in islice(cycle(batches), steps):
        tail_probs = _tail_probabilities(features.times(weights), get_thresholds())
        prob_at_least, prob_above = (
            tail_probs[np.arange(len(rank)), grade_idx]
            for grade_idx in (rank, rank + 1)
        )
        score_grad = sample_weight * (prob_at_least + prob_above - 1)
        weight_grad = np.bincount(
            features.bucket, score_grad[features.row] * features.value, len(weights)
        )

        grad_scale = sample_weight / np.maximum(prob_at_least - prob_above, 1e-9)
        lower = np.bincount(
            rank, grad_scale * prob_at_least * (1 - prob_at_least), num_grades
        )
        upper = np.bincount(
            rank, grad_scale * prob_above * (1 - prob_above), num_grades
        )
        spacing_grad = np.cumsum((lower[1:] - upper[:-1])[::-1])[::-1] * [
            1,
            *np.exp(spacing[1:]),
        ]

        gradient = np.append(weight_grad, spacing_grad)
        squared_grad_sum += gradient**2
        parameters -= learning_rates * gradient / np.sqrt(squared_grad_sum)
    return weights, get_thresholds()


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each grade k, followed by a column of zeros."""
    cut_points = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cut_points) / 2)


def _bytes_at(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    uint64_view = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    excess_bits = (64 - 8 * np.minimum(sizes, 8)).astype(np.uint64)
    return uint64_view[starts] << excess_bits >> excess_bits


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _FIBONACCI_MULTIPLIER
    return values ^ values >> np.uint64(32)
