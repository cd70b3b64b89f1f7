import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskpulse.llm.language_model import fit_language_model, score_texts, tokenize
from deskpulse.llm.tasks import add_rows, aligned_zeros, summed_stripes
from deskpulse.session import temporary_settings
from deskpulse.sources.tables import write_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    between_spaces,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def generate_skip_pattern_text(rng: random.Random) -> str:
    """Generate word triples whose first word determines the third, a pattern only skip-gram features capture well."""
    return " ".join(
        f"open{pair} filler{rng.randrange(150)} close{pair}"
        for pair in rng.choices(range(8), k=20)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_language_model(
        documents(spark, [generate_skip_pattern_text(rng) for _ in range(300)]),
        hash_bits=12,
    )


def test_counts_are_exact_for_broadcast_and_joined_tokens(spark):
    rng = random.Random(0)
    train_texts = [*(prose(rng, 50) for _ in range(30)), *EDGE_CASE_TEXTS[:7]]
    eval_texts = [*train_texts, *EDGE_CASE_TEXTS[7:], prose(rng, 200)]
    model = fit_language_model(
        documents(spark, train_texts), steps=1, hash_bits=8, most_frequent=200
    )
    assert 0 < len(model.network.frequent) <= 200 < model.rare_counts.count()

    counts = Counter(
        token for text in train_texts for token in [*between_spaces(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row, text in zip(
        collect_sorted_by_id(score_texts(documents(spark, eval_texts), model)),
        eval_texts,
        strict=True,
    ):
        token_counts = [counts[token] for token in [*between_spaces(text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_next_token_probabilities_sum_to_one(model):
    network = model.network
    context = network.frequent.outputs(tokenize(pa.array(["open1 filler2"]))[0])[0][:2]
    sequences = np.concatenate(
        [[*context, output] for output in range(network.n_outputs)]
    )
    token_probs = np.ones(len(sequences))
    for positions, _, probabilities, targets in network.softmaxes(
        sequences, np.full(network.n_outputs, 3)
    ):
        token_probs[positions] *= probabilities[np.arange(len(targets)), targets]
    assert token_probs[2::3].sum() == pytest.approx(1, abs=1e-5)
    assert (
        token_probs[2::3].argmax()
        == network.frequent.outputs(tokenize(pa.array(["close1"]))[0])[0][0]
    )


def test_learns_rare_bigrams_with_broadcast_or_join_lookup(spark):
    common_text = " ".join(f"common{i}" for i in range(1100))
    train_df = documents(
        spark, [common_text] * 30 + ["reading writing", "singing dancing"] * 20
    )
    texts = [
        "reading writing",
        "reading dancing",
        "singing dancing",
        "singing writing",
        "new reading common1 writing",
    ]
    models = [
        fit_language_model(train_df, steps=1, most_frequent=limit)
        for limit in (2**21, 1200)
    ]
    assert [model.rare_counts.count() for model in models] == [0, 4]
    broadcast_scores, join_scores = (
        [
            row.score
            for row in collect_sorted_by_id(score_texts(documents(spark, texts), model))
        ]
        for model in models
    )
    assert (
        broadcast_scores[0] > broadcast_scores[1] + 0.3
        and broadcast_scores[2] > broadcast_scores[3] + 0.3
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_outputs_and_weights_scale_with_vocabulary_size(spark):
    texts = [
        " ".join(f"w{row}x{column}" for column in range(1000)) for row in range(600)
    ]
    large_model = fit_language_model(
        documents(spark, texts), steps=0, most_frequent=2000
    )
    assert large_model.network.weights[0].size >= large_model.n_distinct == 600_001
    assert large_model.network.n_outputs > large_model.n_distinct
    assert large_model.rare_counts.select("output").distinct().count() == 600_000
    for row in score_texts(documents(spark, texts[::200]), large_model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-4)


def test_held_out_texts_score_above_unigram_and_shuffled_baselines(spark, model):
    rng = random.Random(2)
    texts = [generate_skip_pattern_text(rng) for _ in range(10)]
    shuffled_texts = [" ".join(rng.sample(text.split(), 60)) for text in texts]
    rows = collect_sorted_by_id(
        score_texts(documents(spark, texts + shuffled_texts), model)
    )
    for original, shuffled in zip(rows[:10], rows[10:]):
        assert original.base_score == pytest.approx(shuffled.base_score)
        assert original.score > 0.8 * original.base_score > shuffled.score


def test_model_is_independent_of_partitioning(spark, model):
    rng = random.Random(1)
    repartitioned_model = fit_language_model(
        documents(spark, [generate_skip_pattern_text(rng) for _ in range(300)], 7),
        hash_bits=12,
    )
    assert np.allclose(
        repartitioned_model.network.weights, model.network.weights, atol=1e-3
    )


def test_task_aggregation_buffer_is_no_larger_than_weights(spark):
    with mock.patch(
        "deskpulse.llm.language_model.summed_stripes", wraps=summed_stripes
    ) as aggregation_spy:
        weights = fit_language_model(
            documents(spark, ["a b c", "a b d"]), steps=1, hash_bits=8
        ).network.weights
    buffer_sizes = [
        np.empty(*call.args[3:5]).nbytes for call in aggregation_spy.call_args_list
    ]
    assert weights.any() and max(buffer_sizes) <= weights.nbytes


def test_larger_models_use_fewer_aggregation_tasks(spark):
    rng = random.Random(5)
    train_df = documents(spark, [generate_skip_pattern_text(rng) for _ in range(60)], 4)
    n_tasks = {}
    for hash_bits in 2, 8:
        with mock.patch.object(
            type(train_df),
            "coalesce",
            autospec=True,
            side_effect=type(train_df).coalesce,
        ) as coalesce_spy:
            model = fit_language_model(train_df, steps=1, hash_bits=hash_bits)
        n_tasks[hash_bits] = sum(call.args[1] for call in coalesce_spy.call_args_list)
        assert (
            n_tasks[hash_bits] - 2
        ) * model.network.weights.size <= 2.5 * model.n_tokens
    assert n_tasks[2] > n_tasks[8] == 2


def test_peak_driver_memory_stays_near_model_size_during_training(spark):
    tracemalloc.start()
    try:
        weights = fit_language_model(
            documents(spark, ["a b c", "a b d"]), steps=1, hash_bits=16
        ).network.weights
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert weights.any() and peak_bytes < 1.5 * weights.nbytes


def test_intermediate_update_tables_are_cleaned_up(spark, tmp_path):
    update_table_counts = []

    def write_and_count_tables(df, path):
        result = write_table(df, path)
        update_table_counts.append(len(list(tmp_path.glob("*/updates-*"))))
        return result

    with (
        mock.patch(
            "deskpulse.sources.workspace.shared_folder", return_value=str(tmp_path)
        ),
        mock.patch("deskpulse.sources.workspace.write_table", write_and_count_tables),
    ):
        fit_language_model(
            documents(spark, ["a b c", "a b d"] * 5), steps=4, hash_bits=8
        )
    assert max(update_table_counts) == 2 and not list(tmp_path.glob("*/updates-*"))


def test_each_training_step_shuffles_once(spark):
    rng = random.Random(6)
    with mock.patch(
        "deskpulse.sources.workspace.write_table", wraps=write_table
    ) as write_spy:
        fit_language_model(
            documents(spark, [generate_skip_pattern_text(rng) for _ in range(60)], 4),
            steps=2,
            hash_bits=2,
        )
    update_dfs = [
        call.args[0]
        for call in write_spy.call_args_list
        if "change" in call.args[0].columns
    ]
    assert [
        df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        for df in update_dfs
    ] == [1, 1]


def test_curvature_persists_across_steps_that_do_not_update_it(spark):
    texts = ["a b c d e f g h", "z", "a b c d e f h g"]
    text = F.get(F.lit(texts), F.pmod(F.xxhash64("id"), F.lit(3)).cast("int"))
    train_df = spark.range(20, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    network = fit_language_model(train_df, steps=3).network
    text_counts = Counter(row.text for row in train_df.collect())
    assert len(text_counts) == 3

    weights = np.zeros_like(network.weights)
    curvature = 2
    for text in texts:
        encoded = pa.RecordBatch.from_struct_array(
            network.frequent.look_up(pa.array([text] * text_counts[text]))
        )
        observed = np.zeros_like(weights)
        expected = np.zeros_like(weights)
        network.add_observed(encoded, observed)
        replace(network, weights=weights).add_expected(encoded, expected)
        curvature += (observed + expected) / 2
        weights += 0.6 * (observed - expected) / curvature
    assert np.allclose(network.weights, weights, atol=1e-5)


def test_training_scans_input_twice_regardless_of_step_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_df = documents(spark, ["a b c", "a b d"] * 5).select("doc_id", "text")
    assert fit_language_model(
        train_df.mapInArrow(count_rows, train_df.schema), steps=3, hash_bits=8
    ).network.weights.any()
    assert rows_read.value == 2 * 10


def test_with_training_gives_same_scores_without_rescanning_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_df, held_out_df = (
        table(spark, "documents", rows).select("doc_id", "text")
        for rows in (
            [(1, "a b c"), (1, "a b c"), (2, None), (None, "a b rare")],
            [(3, "a rare unseen")],
        )
    )
    model = fit_language_model(
        train_df.mapInArrow(count_rows, train_df.schema),
        steps=2,
        hash_bits=8,
        most_frequent=5,
    )
    actual = score_texts(held_out_df, model, with_training=True).collect()
    assert rows_read.value == 2 * 4
    assert len(actual) == 5 and Counter(actual) == Counter(
        score_texts(train_df.union(held_out_df), model).collect()
    )


def test_rare_token_lookup_across_buckets_blocks_and_batches(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(40)))
        for _ in range(60)
    ]
    documents_df = documents(spark, [*texts, None, "unseen unseen"])
    broadcast_model, join_model = (
        fit_language_model(
            documents_df.filter(F.col("doc_id") < 40),
            steps=1,
            hash_bits=8,
            most_frequent=limit,
        )
        for limit in (2**21, 100)
    )
    expected = collect_sorted_by_id(score_texts(documents_df, broadcast_model))
    with (
        mock.patch.multiple(
            "deskpulse.llm.language_model", _TEXTS_PER_BLOCK=8, _TOKENS_PER_BUCKET=5
        ),
        temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
        ),
    ):
        actual = collect_sorted_by_id(score_texts(documents_df, join_model))
    assert (
        broadcast_model.rare_counts.isEmpty() and join_model.rare_counts.count() > 300
    )
    assert np.array(actual) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("width", [17, 32])
def test_add_rows_accumulates_duplicate_indices(width):
    rng = np.random.default_rng(4)
    row_indices = rng.zipf(1.3, 1300) % 700
    values = rng.integers(0, 9, (1300, width)).astype(np.float32)
    sums = aligned_zeros((700, width), np.float32)
    expected = np.zeros((700, width), np.float32)
    add_rows(sums, row_indices, values)
    np.add.at(expected, row_indices, values)
    assert sums.ctypes.data % 128 == 0 and np.array_equal(sums, expected)


def test_null_and_duplicate_ids_are_scored_per_row(spark, model):
    documents_df = table(
        spark, "documents", [(1, "open1 unseen"), (1, "open1 unseen"), (None, None)]
    )
    first, second, null_id_row = collect_sorted_by_id(
        score_texts(
            with_conflicting_columns(documents_df, "score", "row", "rare", "token"),
            model,
        )
    )
    assert first == second and (
        first.n_tokens,
        first.n_known,
        null_id_row.n_tokens,
        null_id_row.n_known,
    ) == (3, 2, 1, 1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []), steps=1, hash_bits=8)
    (row,) = score_texts(documents(spark, ["a b"]), model).collect()
    assert (row.n_known, row.base_score, row.perplexity) == (0, 0, pytest.approx(1024))
