import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm.crf import fit_tagger, forward_backward
from deskpulse.llm.toxicity import (
    infer_word_labels,
    fit_toxicity,
    filter_non_toxic,
    score_toxicity,
)
from deskpulse.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.support import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    insulting,
    labels,
    find_word_matches,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [(insulting if i % 5 == 0 else prose)(rng, 60) for i in range(200)]
    label_rows = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (None, 1),
        (200, None),
        (201, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, [*texts, "unlabelled", None]), labels(spark, label_rows)
    )


@pytest.mark.parametrize("n_words", range(1, 10))
def test_marginals_match_brute_force_enumeration(n_words):
    rng = np.random.default_rng(n_words)
    logits, transitions = rng.normal(0, 3, (2, n_words))
    transitions[::4] = 0
    tags = np.array(list(product((0, 1), repeat=n_words)))
    pairs = tags * np.roll(tags, 1, axis=1)
    weights = np.exp(tags @ logits + pairs @ transitions)
    unary_marginals, pairwise_marginals = forward_backward(logits, transitions)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals[1:] == pytest.approx(
        (weights @ pairs / weights.sum())[1:]
    )


def test_forward_backward_is_stable_on_long_sequence_with_extreme_logits():
    logits = np.random.default_rng(0).choice([-500.0, 500.0], 300_001)
    unary_marginals, _ = forward_backward(logits, np.append(0, np.full(300_000, 8.0)))
    assert np.array_equal(unary_marginals > 0.5, logits > 0)


def test_tagger_learns_context_from_word_labels():
    words = Words.of(
        pa.array(
            ["a muddy boot lay there", "you muddy goose you", "the goose flew"] * 20
        ),
        ALPHANUMERIC_TABLE,
    )
    tagger = fit_tagger(
        [(words, np.tile([0, 0, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0], 20).astype(bool))]
    )
    marginals = tagger.marginals(
        Words.of(pa.array(["the goose lay there you muddy goose"]), ALPHANUMERIC_TABLE)
    )
    assert (marginals > 0.5).tolist() == [False] * 5 + [True] * 2 and tagger.chain[
        1
    ] > 0


def test_annotated_spans_determine_word_labels(spark):
    docs_df = documents(
        spark,
        [
            f"café {number} {'you muddy goose' if number % 2 else 'is open'}"
            for number in range(40)
        ],
    )
    labels_df = docs_df.selectExpr(
        "doc_id",
        "doc_id % 2 AS label",
        "if(doc_id % 2 = 1, array(struct(instr(text, 'muddy') - 1 AS start, length(text) AS end)), NULL) AS marked",
    )
    (row,) = score_toxicity(
        documents(spark, ["you muddy goose"]),
        fit_toxicity(docs_df, labels_df, "marked"),
    ).collect()
    assert [span[:2] for span in row.spans] == [(4, 15)] and row.score > 0.5


def test_rare_words_in_near_duplicate_toxic_texts_are_not_labelled_toxic():
    rng = random.Random(1)
    duplicated_text = " ".join(f"{i}rare" for i in range(200)) + " zorbak"
    texts = [
        *(f"{duplicated_text} {i}" for i in range(10)),
        *(insulting(rng, 60) for _ in range(30)),
    ]
    texts += [prose(rng, 60) for _ in range(200)]
    [tags] = infer_word_labels(
        [Words.of(pa.array(texts), ALPHANUMERIC_TABLE)], [np.arange(240) < 40]
    )
    assert {
        word[0]
        for word, tag in zip(
            (word for text in texts for word in find_word_matches(text)), tags
        )
        if tag
    } == {*INSULTS}


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(2)
    texts = [
        (insulting if i % 2 else prose)(rng, rng.randrange(10, 300)) for i in range(60)
    ]
    assert [
        row.score >= 0.5
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ] == [False, True] * 30


def test_spans_use_character_offsets_in_long_multibyte_text(spark, model):
    text = (
        "日本 é🙂 " + prose(random.Random(3), 50_000) + " Zorbak, quibnar! ba vexwump"
    )
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "Zorbak, quibnar",
        "vexwump",
    ]


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(spark, model):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "ba")]
    docs_df = with_conflicting_columns(
        table(spark, "documents", [*edge_cases, (50, " ".join(INSULTS))]),
        "score",
        "spans",
    )
    scores = [row.score for row in collect_sorted_by_id(score_toxicity(docs_df, model))]
    assert len(scores) == len(edge_cases) + 1 and scores[:3] == [0, 0, 0]
    assert collect_sorted_by_id(
        filter_non_toxic(docs_df, model)
    ) == collect_sorted_by_id(docs_df.filter("doc_id IS DISTINCT FROM 50"))


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_filters_nothing(spark, marks):
    docs_df = documents(spark, ["ba zorbak", ""])
    assert (
        filter_non_toxic(docs_df, fit_toxicity(docs_df, labels(spark, marks))).count()
        == 2
    )
