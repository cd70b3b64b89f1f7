"""A quality classifier: random-indexing word vectors, pooled per document and fed to a calibrated two-layer network.

Every word has a fixed, sparse, random index vector. Summing the index vectors of a word's neighbours over the corpus
gives similar vectors to words used in similar contexts. This needs one pass and no vocabulary, since words are hashed
into a fixed number of embedding rows. Only the network is fitted on a sample. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from deskpulse.llm.fitting import (
    Sample,
    minimise_with_adam,
    collect_labelled_sample,
    sigmoid,
)
from deskpulse.llm.tasks import apply_text_udf, slice_by_bytes, spread, sum_over_texts
from deskpulse.llm.words import ALPHANUMERIC_OR_SYMBOL_TABLE, Words, mix64

_WORD_ROWS = 2**14
_DIMENSIONS = 64
_SIGNS = (1, -1, 1, -1)
_WORDS_PER_BATCH = 2**11

# Gaps between compared words. Features average their cosine similarity and a high power of it that isolates repeats.
_DISTANCES = (1, 2)
_N_FEATURES = _DIMENSIONS + 2 * len(_DISTANCES) + 2

_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)
_WEIGHT_DECAY = 0.3
_BATCH_ROWS = 256
_LEAST_STEPS, _EPOCHS = 400, 40


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling and network weights. Takes a few megabytes regardless of corpus size."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = pool_features(texts, self.vectors)
        logits = _forward((features - self.centre) / self.scale, self.layers)[1]
        return sigmoid(logits / self.temperature) * features.any(axis=1)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 * 2**20,
    hidden_units: int = 32,
) -> QualityModel:
    """Fit word vectors on all `documents`, and train the network on a sample of those labelled 0 or 1 in `labels`.

    The sample has at most `max_documents` texts and `max_bytes` bytes. A fifth is held out for temperature scaling.
    If there are no labelled texts, every text containing words scores 0.5.
    """
    vectors = fit_word_vectors(documents)
    sample = collect_labelled_sample(documents, labels, max_documents, max_bytes)
    layers = _init_layers(hidden_units)
    if not len(sample.texts):
        return QualityModel(
            vectors, np.zeros(_N_FEATURES), np.ones(_N_FEATURES), layers, 1.0
        )

    features = np.concatenate(
        [
            pool_features(sample.texts[batch], vectors)
            for batch in slice_by_bytes(sample.texts)
        ]
    )
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.02
    features = (features - centre) / scale
    calibration_mask = (
        np.arange(len(features)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    )
    _train(layers, features, sample, ~calibration_mask)
    logits = _forward(features[calibration_mask], layers)[1]
    temperature = fit_temperature(
        logits, sample.labels[calibration_mask], sample.weights[calibration_mask]
    )
    return QualityModel(vectors, centre, scale, layers, temperature)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score (the probability of label 1) for every row.

    Texts are never truncated. A text that is null or has no words scores 0. Null and duplicate ids are passed
    through, other columns are ignored, and empty input produces an empty result.
    """
    return spread(documents).select("doc_id", _score(documents, model).alias("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    return spread(documents).filter(_score(documents, model) >= threshold)


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Fit a unit vector per embedding row, weighting its mean-centred context vector and its index vector equally."""
    contexts = _l2_normalise(
        sum_over_texts(
            spread(documents), _add_contexts, (_WORD_ROWS, _DIMENSIONS), np.int64
        )
    )
    has_context = contexts.any(axis=1)
    contexts[has_context] -= contexts.sum(axis=0) / max(has_context.sum(), 1)
    index_vectors = np.zeros_like(contexts)
    for positions, sign in zip(_index_positions(), _SIGNS):
        index_vectors[np.arange(_WORD_ROWS), positions] = sign
    return _l2_normalise(_l2_normalise(contexts) + _l2_normalise(index_vectors)).astype(
        np.float32
    )


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute each text's features: mean word vector, nearby-word similarities, norm of the mean and log word count."""
    words, rows = _tokenize_to_rows(texts)
    sums = np.zeros((len(texts), _DIMENSIONS))
    similarities = np.zeros((len(_DISTANCES), len(words)))
    for start in range(0, len(words), _WORDS_PER_BATCH):
        text_ids = words.owners[start : start + _WORDS_PER_BATCH]
        embeddings = vectors.take(
            rows[start : start + _WORDS_PER_BATCH + max(_DISTANCES)], axis=0
        )
        unique_ids = text_ids[np.flatnonzero(np.diff(text_ids, prepend=-1))]
        sums[unique_ids] += (unique_ids[:, None] == text_ids).astype(
            float
        ) @ embeddings[: len(text_ids)].astype(float)
        for cosines, gap in zip(similarities, _DISTANCES):
            cosines[start:][: len(embeddings[gap:])] = np.einsum(
                "ij,ij->i", embeddings[:-gap], embeddings[gap:]
            )
    for cosines, gap in zip(similarities, _DISTANCES):
        cosines[:-gap] *= words.owners[:-gap] == words.owners[gap:]
    repeat_scores = np.square(np.square(np.square(similarities)))
    similarity_sums = [
        np.bincount(words.owners, values, len(texts))
        for values in (*similarities, *repeat_scores)
    ]
    means = (
        np.column_stack([sums, *similarity_sums]) / np.maximum(words.counts, 1)[:, None]
    )
    return np.column_stack(
        [means, np.linalg.norm(means[:, :_DIMENSIONS], axis=1), np.log1p(words.counts)]
    )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Grid-search the temperature that minimises weighted log loss. Return 1 if there are no logits."""
    if not len(logits):
        return 1.0
    margins = np.where(labels == 1, logits, -logits)
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: weights @ np.logaddexp(0, -margins / temperature),
        )
    )


def _score(documents: DataFrame, model: QualityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )


def _tokenize_to_rows(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts and hash words to embedding rows. Case and symbol runs are kept as strong quality signals."""
    words = Words.of(texts, ALPHANUMERIC_OR_SYMBOL_TABLE, lower=False)
    return words, (words.hashes() & (_WORD_ROWS - 1)).view(np.int64)


def _index_positions() -> np.ndarray:
    """Return the position of each of `_SIGNS` in every index vector. Signs use disjoint bands, so they never cancel."""
    band = _DIMENSIONS // len(_SIGNS)
    offsets = (
        (mix64(np.arange(len(_SIGNS) * _WORD_ROWS)) % band)
        .view(np.int64)
        .reshape(len(_SIGNS), _WORD_ROWS)
    )
    return offsets + band * np.arange(len(_SIGNS))[:, None]


def _add_contexts(texts: pa.Array, contexts: np.ndarray) -> None:
    """Add the index vectors of each word's two neighbours to `contexts` in place.

    The right neighbour's vector is reversed to distinguish left from right context.
    """
    words, rows = _tokenize_to_rows(texts)
    right_indices = np.flatnonzero(words.follows())
    left = rows[right_indices - 1]
    right = rows[right_indices]
    for positions, sign in zip(_index_positions(), _SIGNS):
        np.add.at(contexts.ravel(), right * _DIMENSIONS + positions[left], sign)
        np.add.at(
            contexts.ravel(), (left + 1) * _DIMENSIONS - 1 - positions[right], sign
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _init_layers(hidden_units: int) -> list[np.ndarray]:
    w1 = np.random.default_rng(0).normal(
        0, _N_FEATURES**-0.5, (_N_FEATURES, hidden_units)
    )
    return [w1, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)]


def _forward(
    features: np.ndarray, layers: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(features @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _train(
    layers: list[np.ndarray],
    features: np.ndarray,
    sample: Sample,
    train_mask: np.ndarray,
) -> None:
    features, labels, weights = (
        features[train_mask],
        sample.labels[train_mask],
        sample.weights[train_mask],
    )
    w1, _, w2, _ = layers
    decay = _WEIGHT_DECAY / len(features)
    n_batches = len(features) // _BATCH_ROWS + 1

    def compute_gradients(step: int) -> list[np.ndarray]:
        batch = slice(step % n_batches, None, n_batches)
        hidden, logits = _forward(features[batch], layers)
        errors = (
            (sigmoid(logits) - labels[batch]) * weights[batch] / weights[batch].sum()
        )
        d_hidden = np.outer(errors, w2) * (hidden > 0)
        return [
            features[batch].T @ d_hidden + decay * w1,
            d_hidden.sum(0),
            errors @ hidden + decay * w2,
            errors.sum(),
        ]

    minimise_with_adam(
        layers, compute_gradients, _LEAST_STEPS + _EPOCHS * n_batches, rate=0.01
    )
