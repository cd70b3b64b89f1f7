"""A binary linear-chain conditional random field (CRF), vectorised over the words of a batch of texts.

With two tags, the transition matrix reduces to one weight for consecutive tagged words, and each forward-backward
message reduces to one ratio. Texts are concatenated into one chain, with zero transition weight at their boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from deskpulse.llm.fitting import minimise_with_adam
from deskpulse.llm.words import Words

STEM_BYTES = (4, 5, 6)

# Logits are clipped to this bound so that products of odds cannot overflow.
_MAX_LOGIT = 30
_PRIOR_PRECISION = 0.5
_LEAST_STEPS, _EPOCHS = 60, 2


@dataclass(frozen=True)
class Tagger:
    """A binary CRF tagger.

    `weights` has one entry per known feature and a trailing 0 for unknown features. `chain` holds the bias and the
    transition weight.
    """

    features: pd.Index
    weights: np.ndarray
    chain: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its whole text."""
        return self.infer(self.feature_ids(words), words.follows())[0]

    def feature_ids(self, words: Words) -> np.ndarray:
        return np.stack(
            [
                self.features.get_indexer(column).astype(np.int32)
                for column in _extract_features(words)
            ]
        )

    def infer(
        self, feature_ids: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bias, transition = self.chain
        return forward_backward(
            sum(self.weights.take(ids) for ids in feature_ids) + bias,
            transition * has_prev,
        )


def fit_tagger(batches: Sequence[tuple[Words, np.ndarray]]) -> Tagger:
    """Fit a tagger by maximising the conditional likelihood under a Gaussian prior, one batch of texts per step.

    Only features seen on a tagged word get a weight. That keeps the model small, and leaves unknown words untagged.
    """
    tagged_features = [
        column[tags] for words, tags in batches for column in _extract_features(words)
    ]
    features = pd.Index(
        np.unique(np.concatenate([np.empty(0, np.uint64), *tagged_features]))
    )
    n_words = sum(len(tags) for _, tags in batches)
    n_tagged = sum(tags.sum() for _, tags in batches)
    if not n_tagged:
        return Tagger(features, np.zeros(1), np.array([-_MAX_LOGIT, 0.0]))
    tagger = Tagger(
        features,
        np.zeros(len(features) + 1),
        np.array([np.log(n_tagged / n_words), 0.0]),
    )
    encoded_batches = [
        (tagger.feature_ids(words), words.follows(), tags) for words, tags in batches
    ]

    def compute_gradients(step: int) -> list[np.ndarray]:
        feature_ids, has_prev, tags = encoded_batches[step % len(encoded_batches)]
        unary, pairwise = tagger.infer(feature_ids, has_prev)
        errors = unary - tags
        weight_grad = tagger.weights * _PRIOR_PRECISION / len(encoded_batches)
        for ids in feature_ids:
            np.add.at(weight_grad, ids, errors)
        weight_grad[-1] = 0
        return [
            weight_grad,
            np.array(
                [
                    errors.sum(),
                    ((pairwise - (tags & np.roll(tags, 1))) * has_prev).sum(),
                ]
            ),
        ]

    minimise_with_adam(
        [tagger.weights, tagger.chain],
        compute_gradients,
        _LEAST_STEPS + _EPOCHS * len(encoded_batches),
        rate=0.3,
    )
    return tagger


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise marginals: P(word `i` is tagged) and P(words `i - 1` and `i` are both tagged).

    A tag sequence scores `logits[i]` if word `i` is tagged, plus `transitions[i]` if word `i - 1` is also tagged.
    `transitions[0]` must be 0.
    """
    odds = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
    transition_factors = np.exp(transitions)
    ones = np.ones(len(odds))
    forward = odds * _solve_ratio_recurrence(
        odds * np.roll(transition_factors, -1), ones, odds
    )
    backward = _solve_ratio_recurrence(
        (odds * transition_factors)[::-1], ones, odds[::-1]
    )[::-1]
    unary = forward * backward
    prev_odds = np.roll(forward, 1) * transition_factors
    unary /= 1 + unary
    return unary, unary * prev_odds / (1 + prev_odds)


def hash_word_forms(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefix stems, so that tags generalise to words with other suffixes."""
    return [words.hashes(), *(words.prefix_hashes(n_bytes) for n_bytes in STEM_BYTES)]


def _extract_features(words: Words) -> list[np.ndarray]:
    """Return each word's hashed features: its word forms and its bigrams with the previous and next words."""
    forms = hash_word_forms(words)
    has_prev = words.follows()
    prev_hash = np.roll(forms[0], 1) * has_prev
    next_hash = np.roll(forms[0] * has_prev, -1)
    return [
        column + salt
        for salt, column in enumerate(
            [*forms, 3 * prev_hash + forms[0], 3 * next_hash + forms[0]]
        )
    ]


def _solve_ratio_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[0] = 1, x[i + 1] = (a[i] x[i] + b[i]) / (c[i] x[i] + 1).

    Two consecutive steps compose into one of the same form, so the chain is halved recursively. This is exact, and
    takes a few array operations per recursion level regardless of the length of the longest text.
    """
    x = np.ones(len(a))
    if len(a) > 2:
        if len(a) % 2:
            a, b, c = (np.append(values, 1.0) for values in (a, b, c))
        (a0, b0, c0), (a1, b1, c1) = (
            (a[parity::2], b[parity::2], c[parity::2]) for parity in (0, 1)
        )
        scale = 1 / (c1 * b0 + 1)
        x[::2] = _solve_ratio_recurrence(
            (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
        )
    even = slice(0, len(x) - 1, 2)
    x[1::2] = (a[even] * x[even] + b[even]) / (c[even] * x[even] + 1)
    return x
