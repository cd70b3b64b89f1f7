"""Toxic span tagging with a linear-chain conditional random field (CRF), and document-level toxicity scoring.

The tagger trains on word-level labels. When only document labels are available, `infer_word_labels` attributes them
to individual words. A document's score is a logistic function of the tagger's marginals, based on the number of
likely toxic words and the total word count. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from deskpulse.llm.crf import Tagger, fit_tagger, hash_word_forms
from deskpulse.llm.fitting import collect_labelled_sample, sigmoid
from deskpulse.llm.tasks import lists, apply_text_udf, records, slice_by_bytes, spread
from deskpulse.llm.words import ALPHANUMERIC_TABLE, Words

_RESULT_SCHEMA = "score double, toxic_words double, spans array<struct<start long, end long, probability double>>"
_BATCH_BYTES = 2**17

# A word or stem is a candidate if it is this many times as frequent in toxic texts as in non-toxic texts.
_SUSPECT_RATIO = 8
# A candidate is labelled toxic if its mean share of the evidence in the toxic texts containing it reaches this value.
_MIN_ATTRIBUTION = 0.04


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and logistic regression coefficients. Model size is bounded by the training sample."""

    tagger: Tagger
    coefficients: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        marginals = self.tagger.marginals(words)
        expected_counts, features = _summarise(words, marginals)
        first_word, last_word = words.runs(marginals >= 0.5)
        start, end = words.characters(first_word, last_word)
        spans = records(
            start=start, end=end, probability=np.maximum.reduceat(marginals, first_word)
        )
        return records(
            score=np.where(
                words.counts > 0, sigmoid(features @ self.coefficients), 0.0
            ),
            toxic_words=expected_counts,
            spans=lists(spans, words.owners[first_word], len(texts)),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    spans_column: str | None = None,
    max_documents: int = 8_000,
    max_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Fit a model on a sample of the `documents` labelled 0 or 1 in `labels`, capped at `max_documents` and `max_bytes`.

    `spans_column` names a column of `labels` holding the start and end character offsets of toxic spans. If omitted,
    word labels come from `infer_word_labels`. If no word is labelled toxic (e.g. there are no toxic examples), the
    model never tags any.
    """
    sample = collect_labelled_sample(
        documents, labels, max_documents, max_bytes, spans_column
    )
    chunks = list(slice_by_bytes(sample.texts, _BATCH_BYTES))
    batches = [Words.of(sample.texts[chunk], ALPHANUMERIC_TABLE) for chunk in chunks]
    if spans_column:
        tags = [
            _overlaps_spans(words, sample.details[chunk])
            for words, chunk in zip(batches, chunks)
        ]
    else:
        tags = infer_word_labels(
            batches, [sample.labels[chunk] == 1 for chunk in chunks]
        )
    tagger = fit_tagger(list(zip(batches, tags)))
    batch_features = [
        _summarise(words, tagger.marginals(words))[1] for words in batches
    ]
    features = np.concatenate([np.empty((0, 3)), *batch_features])
    return ToxicityModel(
        tagger, _fit_logistic(features, sample.labels, sample.weights * len(features))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1), toxic_words (expected count) and spans for every row.

    A span is a run of words that each have a toxicity probability of at least 0.5. It holds zero-based, end-exclusive
    character offsets and its maximum marginal. Texts are never truncated. Null texts and texts with no words score 0.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns an empty result.
    """
    return (
        spread(documents)
        .select("doc_id", _score(documents, model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_non_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    return spread(documents).where(_score(documents, model)["score"] < threshold)


def infer_word_labels(
    batches: Sequence[Words], toxic_masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Infer word-level labels for each batch from the text-level labels in `toxic_masks`.

    The evidence for a word or stem is the number of toxic texts containing it, minus one and minus a weighted count of
    the non-toxic texts containing it. Each toxic text distributes its attribution in proportion to that evidence. The
    many rare words in near-duplicate toxic texts therefore each fall below the threshold, while an insult gets a large
    share wherever it occurs.
    """
    toxic_forms = [
        _forms_by_text(words, is_toxic) for words, is_toxic in zip(batches, toxic_masks)
    ]
    forms, counts = np.unique(
        np.concatenate([np.empty(0, np.uint64), *(f for f, _ in toxic_forms)]),
        return_counts=True,
    )
    vocab = pd.Index(forms[counts > 1])
    n_toxic = counts[counts > 1]

    # The last entry of each array is the out-of-vocabulary bucket.
    evidence = np.append(n_toxic - 1.0, 0)
    attribution = np.zeros(len(vocab) + 1)
    non_toxic_weight = (
        _SUSPECT_RATIO
        * sum(map(np.sum, toxic_masks))
        / max(sum(np.sum(~is_toxic) for is_toxic in toxic_masks), 1)
    )
    for words, is_toxic in zip(batches, toxic_masks):
        np.subtract.at(
            evidence,
            vocab.get_indexer(_forms_by_text(words, ~is_toxic)[0]),
            non_toxic_weight,
        )
    evidence = np.maximum(evidence, 0)
    for forms, text_idx in toxic_forms:
        form_evidence = evidence[form_ids := vocab.get_indexer(forms)]
        np.add.at(
            attribution,
            form_ids,
            form_evidence
            / np.maximum(np.bincount(text_idx, form_evidence), 1)[text_idx],
        )

    is_toxic_form = np.append(attribution[:-1] >= _MIN_ATTRIBUTION * n_toxic, False)
    return [
        is_toxic[words.owners]
        & np.any(
            [
                is_toxic_form[vocab.get_indexer(forms)]
                for forms in hash_word_forms(words)
            ],
            axis=0,
        )
        for words, is_toxic in zip(batches, toxic_masks)
    ]


def _overlaps_spans(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap any span in their text."""
    starts, ends = words.characters(np.arange(len(words)), np.arange(len(words)))
    tags = np.zeros(len(words), bool)
    for lo, hi, text_spans in zip(words.bounds, words.bounds[1:], spans.to_pylist()):
        for span in text_spans or ():
            tags[lo:hi] |= (starts[lo:hi] < span["end"]) & (span["start"] < ends[lo:hi])
    return tags


def _forms_by_text(
    words: Words, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and stem hashes of each text selected by `text_mask`, with their text indices."""
    word_mask = text_mask[words.owners]
    forms_by_kind = [forms[word_mask] for forms in hash_word_forms(words)]
    forms = np.concatenate(forms_by_kind)
    text_idx = np.tile(words.owners[word_mask], len(forms_by_kind))
    is_first = ~pd.Index(forms + text_idx.astype(np.uint64)).duplicated()
    return forms[is_first], text_idx[is_first]


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.assess(texts), _RESULT_SCHEMA
    )


def _summarise(words: Words, marginals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's expected toxic word count and its scoring features.

    The features use squared marginals; otherwise, small per-word probabilities would add up to flag any long text.
    """
    expected_counts, sum_squares = (
        np.bincount(words.owners, marginals**power, len(words.counts)).astype(float)
        for power in (1, 2)
    )
    return expected_counts, np.column_stack(
        [
            np.ones(len(sum_squares)),
            np.log1p(sum_squares),
            np.log1p(words.counts / 1000),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method. With few examples the prior dominates: one toxic word scores 0.5."""
    prior = np.array([-4 * np.log(2), 4.0, 0.0])
    coefficients = prior.copy()
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + coefficients - prior
        step = np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + np.eye(3),
            gradient,
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients
