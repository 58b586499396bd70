"""Language identification from averaged subword embeddings, with calibrated rejection.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017): each subword of a
text is hashed to an embedding, and a linear softmax classifies their mean.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsift.llm.arrays import SPACE, padded_bytes, rebatch_by_bytes, translate_bytes
from chartsift.llm.documents import share, select_texts, sanitize_text
from chartsift.llm.sampling import training_sample
from chartsift.operators.partitioning import repartition_if_small

UNDETERMINED = "und"

# Subwords are n-grams of two to four UTF-8 bytes from a lower-cased word padded with a space on each side.
_LONGEST_SUBWORD = 4
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 16

_CALIBRATION_STRIDE = 5
# Languages with fewer sampled texts than this get no holdout set, as all their texts are needed for training.
_MIN_TEXTS_FOR_HOLDOUT = 15
_EXCERPT_CHARACTERS = (8, 20, 50, 150)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # One row per hash bucket. Row 0 and the rows of subwords not seen in training stay zero.
    embeddings: np.ndarray
    seen: np.ndarray
    output: np.ndarray
    # The logits of a text with n subwords are scaled by sharpness * n / (n + half_evidence).
    sharpness: float = 1.0
    half_evidence: float = 0.0
    # A prediction is rejected unless its probability and its fraction of known subwords exceed these thresholds.
    threshold: float = 0.5
    known_threshold: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, subword count and fraction of known subwords for each text."""
        is_subword = np.arange(len(self.embeddings)) > 0
        sums = _sum_over_subwords(
            texts, np.column_stack([self.embeddings, is_subword, self.seen])
        )
        n_subwords = np.maximum(sums[:, -2], 1)
        return (
            sums[:, :-2] / n_subwords[:, None] @ self.output,
            n_subwords,
            sums[:, -1] / n_subwords,
        )

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * n_subwords / (n_subwords + self.half_evidence))[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``language``, ``score`` and ``rejected`` for each text. Texts must be non-null."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        rejected = ~has_letter
        if self.languages and has_letter.any():
            logits, n_subwords, known_fraction = self.logits(texts.filter(has_letter))
            probs = self.probabilities(logits, n_subwords)
            label_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
            rejected[has_letter] = (scores[has_letter] <= self.threshold) | (
                known_fraction <= self.known_threshold
            )
        languages = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["language", "score", "rejected"]
        )

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Broadcast the model and apply ``predict`` to a column as an Arrow UDF."""
        broadcast_model = share(spark, self)

        @F.arrow_udf("language string, score double, rejected boolean")
        def identify_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict(texts)

        return identify_language(text)


def train_language_model(
    docs: DataFrame,
    *,
    label_column: str = "lang",
    sample_rows: int = 3000,
    sample_bytes: int = 16 << 20,
    hash_bits: int = 17,
    dimensions: int = 14,
    epochs: int = 2,
    learning_rate: float = 2.0,
    threshold: float = 0.5,
) -> LanguageModel:
    """Train a model on labelled documents that contain a letter, sampling down to the row and byte limits.

    The embeddings and output layer are trained on 80% of the sample by stochastic gradient descent. The held-out
    20%, as full texts and short excerpts, is used for calibration, so that ``threshold`` reflects the actual
    probability of being correct: by default, predictions with a probability of 0.5 or less are rejected. With no
    labelled documents, the model has no languages.
    """
    labelled = docs.select(
        F.col(label_column).cast("string").alias("label"), sanitize_text().alias("text")
    )
    valid_docs = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = training_sample(valid_docs, sample_rows, sample_bytes)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )

    held_out = np.zeros(len(labels), bool)
    for label in np.flatnonzero(np.bincount(labels) >= _MIN_TEXTS_FOR_HOLDOUT):
        held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    rng = np.random.default_rng(0)
    model = LanguageModel(
        tuple(languages),
        np.zeros((1 + (1 << hash_bits), dimensions), np.float32),
        np.zeros(1 + (1 << hash_bits), bool),
        rng.normal(size=(dimensions, len(languages))).astype(np.float32),
        threshold=threshold,
    )
    _run_sgd(
        model,
        sample["text"].filter(~held_out),
        labels[~held_out],
        epochs,
        learning_rate,
        rng,
    )
    if not held_out.any():
        return model
    return _calibrate(
        model, sample["text"].filter(held_out).to_pylist(), labels[held_out], rng
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``language``, ``score`` and ``rejected`` for each row, based only on its full text.

    The score is the calibrated probability of the language; ties are broken alphabetically. A prediction is
    rejected if the score is too low, or if the out-of-vocabulary subword rate is far higher than in held-out texts,
    e.g. for a script not seen in training. Text that is null or has no letters is labelled ``und`` with score 0 and
    rejected. A model with no languages also labels all other texts ``und``, but does not reject them. Rows with null
    or duplicate ids each produce an output row, other columns are ignored, and empty input returns no rows.
    """
    prediction = model.identify(docs.sparkSession, F.col("text"))
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows that ``identify_languages`` rejects, preserving all columns."""
    # Use a generator, because Spark would push a filter down below the repartition of a small input.
    accepted = F.when(
        ~model.identify(docs.sparkSession, sanitize_text())["rejected"],
        F.array(F.struct("*")),
    )
    return repartition_if_small(docs).select(F.inline(accepted))


def _extract_letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = padded_bytes(pc.utf8_lower(texts))
    return translate_bytes(data, _LETTER_BYTES), offsets


def _hash_subwords(letters: np.ndarray, n_buckets: int) -> list[np.ndarray]:
    """Return one array per subword length with the hash bucket at each byte offset, or 0 if no subword starts there.

    The last ``_LONGEST_SUBWORD - 1`` offsets are omitted.
    """
    n_starts = len(letters) - _LONGEST_SUBWORD + 1
    in_word = letters != SPACE
    packed = letters[:n_starts].astype(np.uint32)
    valid = in_word[:n_starts] | in_word[1 : n_starts + 1]
    shift = np.uint32(33 - n_buckets.bit_length())
    buckets_by_length = []
    for offset in range(1, _LONGEST_SUBWORD):
        packed = packed << np.uint32(8) | letters[offset : n_starts + offset]
        buckets_by_length.append(
            ((packed * _FIBONACCI_MULTIPLIER >> shift) + np.uint32(1)) * valid
        )
        valid = valid & in_word[offset : n_starts + offset]
    return buckets_by_length


def _sum_over_subwords(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum the ``table`` rows of each text's subwords, processing in chunks to bound memory use."""
    sums = []
    for batch in rebatch_by_bytes([pa.record_batch({"text": texts})]):
        letters, offsets = _extract_letter_bytes(batch["text"])
        batch_sums = np.zeros((len(batch), table.shape[1]))
        for chunk_start in range(0, len(letters) - _LONGEST_SUBWORD + 1, _CHUNK_BYTES):
            chunk = letters[
                chunk_start : chunk_start + _CHUNK_BYTES + _LONGEST_SUBWORD - 1
            ]
            buckets = np.column_stack(_hash_subwords(chunk, len(table) - 1))
            ones = np.ones(buckets.size, np.float32)
            local_offsets = np.clip(offsets - chunk_start, 0, len(buckets))
            for text_idx in np.flatnonzero(np.diff(local_offsets)):
                text_buckets = buckets[
                    local_offsets[text_idx] : local_offsets[text_idx + 1]
                ].ravel()
                batch_sums[text_idx] += ones[: len(text_buckets)] @ table.take(
                    text_buckets, axis=0
                )
        sums.append(batch_sums)
    return np.concatenate(sums)


def _run_sgd(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int,
    initial_lr: float,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy by updating the model in place per text, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    letters, offsets = _extract_letter_bytes(texts)
    features = []
    for start, end in zip(offsets, offsets[1:]):
        buckets = np.concatenate(
            _hash_subwords(letters[start:end], len(embeddings) - 1)
        )
        buckets, counts = np.unique(buckets[buckets > 0], return_counts=True)
        model.seen[buckets] = True
        features.append((buckets, (counts / counts.sum()).astype(np.float32)))

    # Run extra epochs on small samples so that they still get enough gradient updates.
    effective_epochs = max(epochs, 1000 // max(1, len(features)))
    indices = np.concatenate(
        [rng.permutation(len(features)) for _ in range(effective_epochs)]
    )
    for text_idx, lr in zip(
        indices,
        np.linspace(initial_lr, 0, len(indices), endpoint=False, dtype=np.float32),
    ):
        buckets, weights = features[text_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[labels[text_idx]] -= 1
        embeddings[buckets] = vectors - np.outer(weights, lr * (output @ error))
        output -= lr * np.outer(mean, error)


def _calibrate(
    model: LanguageModel, texts: list[str], labels: np.ndarray, rng: np.random.Generator
) -> LanguageModel:
    """Fit length-dependent temperature scaling. Short excerpts provide the hard examples that full texts lack."""
    examples = list(texts)
    for size in _EXCERPT_CHARACTERS:
        starts = rng.integers([max(1, len(text) - size) for text in texts])
        examples += [text[start : start + size] for text, start in zip(texts, starts)]
    targets = np.resize(labels, len(examples))
    logits, n_subwords, known_fraction = model.logits(pa.array(examples))

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, n_subwords)[
                np.arange(len(targets)), targets
            ]
            + 1e-6
        ).mean()

    grid = (
        (2 ** (power / 2), half)
        for power in range(-4, 11)
        for half in (0, 10, 30, 100, 300, 1000)
    )
    model = min(
        (
            replace(model, sharpness=sharpness, half_evidence=half)
            for sharpness, half in grid
        ),
        key=log_loss,
    )
    known_fraction_p5 = float(np.quantile(known_fraction[: len(texts)], 0.05))
    return replace(model, known_threshold=known_fraction_p5 / 2)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
