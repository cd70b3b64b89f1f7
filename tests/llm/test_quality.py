import random

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm.fitting import collect_labelled_sample, sigmoid
from deskpulse.llm.quality import (
    fit_temperature,
    fit_quality,
    filter_by_quality,
    pool_features,
    score_quality,
    fit_word_vectors,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    labels,
    prose,
    table,
    with_conflicting_columns,
)


def generate_mixed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (prose if i % 4 else junk)(rng, rng.randrange(20, 200)) for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
    return fit_quality(
        documents(spark, [*generate_mixed_texts(0, 240), None]),
        labels(spark, [*label_rows, (240, 0), (None, 1)]),
    )


def test_classifies_held_out_documents_correctly(spark, model):
    rows = collect_sorted_by_id(
        score_quality(documents(spark, generate_mixed_texts(1, 120)), model)
    )
    assert [row.score >= 0.5 for row in rows] == [False, True, True, True] * 30


def test_words_with_same_context_have_similar_vectors(spark):
    vectors = fit_word_vectors(
        documents(
            spark,
            [
                "the cat sleeps",
                "the dog sleeps",
                "pay tax now",
                *generate_mixed_texts(0, 9),
            ],
        )
    )
    cat, dog, tax = pool_features(pa.array(["cat", "dog", "tax"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog > cat @ tax + 0.25


def test_pooled_features_are_independent_of_batching(model):
    texts = [
        *generate_mixed_texts(2, 30),
        "",
        "one",
        prose(random.Random(0), 9000),
        "ba ba",
    ]
    unbatched_features = np.concatenate(
        [pool_features(pa.array([text]), model.vectors) for text in texts]
    )
    assert np.allclose(
        pool_features(pa.array(texts), model.vectors), unbatched_features
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, outcomes, np.ones(len(logits))) == pytest.approx(
        3, rel=0.1
    )


def test_end_of_long_text_affects_score(spark, model):
    rng = random.Random(3)
    prefix = prose(rng, 3000)
    clean_row, noisy_row = collect_sorted_by_id(
        score_quality(
            documents(spark, [prefix, f"{prefix} {junk(rng, 60_000)}"]), model
        )
    )
    assert clean_row.score > 0.5 > noisy_row.score


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    clean_text = prose(random.Random(4), 100)
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (50, clean_text),
        (None, clean_text),
    ]
    documents_df = with_conflicting_columns(
        table(spark, "documents", edge_case_rows), "score"
    )
    scores = [
        row.score for row in collect_sorted_by_id(score_quality(documents_df, model))
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[:3] == [0, 0, 0]
        and min(scores[-3:]) > 0.5
    )
    expected = [
        row
        for row, score in zip(collect_sorted_by_id(documents_df), scores, strict=True)
        if score >= 0.5
    ]
    assert collect_sorted_by_id(filter_by_quality(documents_df, model)) == expected


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = documents(spark, ["some text", "$$$"])
    assert [
        row.score
        for row in score_quality(
            documents_df, fit_quality(documents_df, labels(spark, []))
        ).collect()
    ] == [0.5, 0.5]


def test_sample_respects_size_limits_and_weights_preserve_class_proportions(spark):
    texts = [f"{doc_id:010}" for doc_id in range(200)]
    label_rows = [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    sample = collect_labelled_sample(
        documents(spark, texts),
        labels(spark, label_rows),
        most_documents=30,
        most_bytes=200,
    )
    assert np.bincount(sample.labels).tolist() == [10, 10]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([0.9, 0.1])
    assert [int(text) < 20 for text in sample.texts.to_pylist()] == list(
        sample.labels == 1
    )
    assert (
        sample.texts
        == collect_labelled_sample(
            documents(spark, texts, 7), labels(spark, label_rows), 30, 200
        ).texts
    )
