"""Test fitted models against closed-form solutions where available, and otherwise by holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse import Dataset
from deskpulse.functions.measures import with_measures
from deskpulse.models.forecast import (
    FIRST_FORECAST_DAY,
    forecast_issue_volume,
    forecast_volume,
)
from deskpulse.models.pace import agent_adjusted_pace, fit_pace_factors
from deskpulse.models.predictions import (
    FIRST_SCORED_DAY,
    expected_durations,
    predict_duration,
    predict_repeat_contact,
    predict_resolution,
    resolution_chances,
    predict_return_probabilities,
)
from deskpulse.models.segments import cluster_agents, segment_agents
from deskpulse.operators.pagerank import pagerank
from deskpulse.plans.customers.handoffs import agent_handoff_rank
from deskpulse.schemas import LONG, STRING, build_schema
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    at,
    frame,
    interaction,
    collect_rows,
    settings,
)

CUTOFF = at(str(FIRST_SCORED_DAY))
WEEK = pd.Timedelta(days=7)
EDGE_SCHEMA = build_schema(source=STRING, target=STRING, weight=LONG)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


@pytest.fixture(scope="module")
def facts(spark, sample_dir) -> pd.DataFrame:
    return to_pandas(Dataset(spark, sample_dir).facts())


def with_next_contact(facts: pd.DataFrame) -> pd.DataFrame:
    contacts = facts.dropna(subset=["customer_id", "issue_type", "start_time"])
    contacts = contacts.sort_values(["start_time", "interaction_id"])
    next_contact = contacts.groupby(["customer_id", "issue_type"])[
        ["start_time", "agent_id"]
    ].shift(-1)
    return contacts.assign(
        came_back=next_contact.start_time - contacts.start_time <= WEEK,
        next_agent=next_contact.agent_id,
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


def test_resolution_model_beats_base_rate_baseline(spark, sample_dir, facts):
    predictions = to_pandas(predict_resolution(spark, sample_dir))
    holdout = facts[facts.start_time >= CUTOFF]
    assert dict(zip(predictions.interaction_id, predictions.resolved)) == dict(
        zip(holdout.interaction_id, holdout.resolved)
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(predictions.resolved, probability, 1 - probability)
        ).mean()

    assert log_loss(predictions.probability) <= 0.92 * log_loss(
        facts[facts.start_time < CUTOFF].resolved.mean()
    )


def test_duration_model_beats_median_baseline(spark, sample_dir, facts):
    predictions = to_pandas(predict_duration(spark, sample_dir))
    timed_facts = facts[facts.duration_seconds > 0]
    assert sorted(predictions.interaction_id) == sorted(
        timed_facts[timed_facts.start_time >= CUTOFF].interaction_id
    )

    def mean_abs_log_error(predicted) -> float:
        return np.log(predicted / predictions.interaction_duration).abs().mean()

    median_minutes = (
        timed_facts[timed_facts.start_time < CUTOFF].duration_seconds.median() / 60
    )
    assert mean_abs_log_error(
        predictions.predicted_minutes
    ) <= 0.75 * mean_abs_log_error(median_minutes)


def test_repeat_contact_model_beats_resolution_status_baseline(
    spark, sample_dir, facts
):
    contacts = with_next_contact(facts)
    holdout = contacts[
        (contacts.start_time >= CUTOFF) & (contacts.start_time < CUTOFF + 2 * WEEK)
    ]
    holdout = holdout.set_index("interaction_id").sort_index()
    predictions = (
        to_pandas(predict_repeat_contact(spark, sample_dir))
        .set_index("interaction_id")
        .sort_index()
    )
    assert predictions.came_back.equals(holdout.came_back)
    baseline_auc = area_under_curve(holdout.came_back, ~holdout.resolved)
    assert (
        area_under_curve(holdout.came_back, predictions.probability)
        >= baseline_auc + 0.01
    )


def test_forecast_beats_trailing_mean_baseline(spark, sample_dir, facts):
    forecast = to_pandas(forecast_issue_volume(spark, sample_dir))
    valid_facts = facts.dropna(subset=["issue_type", "start_time"])
    daily_counts = valid_facts.groupby(
        ["issue_type", valid_facts.start_time.dt.date]
    ).size()
    history = valid_facts[valid_facts.start_time < at(str(FIRST_FORECAST_DAY))]
    assert len(forecast) == 14 * history.issue_type.nunique()
    actual_counts = [
        daily_counts.get(key, 0)
        for key in zip(forecast.issue_type, forecast.start_date)
    ]
    assert list(forecast.actual_interactions) == actual_counts

    trailing_mean = (
        history[history.start_time >= at(str(FIRST_FORECAST_DAY), days=-28)]
        .groupby("issue_type")
        .size()
        / 28
    )
    baseline_error = (
        (
            forecast.issue_type.map(trailing_mean).fillna(0)
            - forecast.actual_interactions
        )
        .abs()
        .sum()
    )
    assert (
        forecast.forecast_interactions - forecast.actual_interactions
    ).abs().sum() <= 0.85 * baseline_error


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    is_holdout = F.col("start_time") >= CUTOFF
    perturbed_df = data.facts().withColumns(
        {
            "resolved": F.col("resolved") != is_holdout,
            "duration_seconds": F.col("duration_seconds")
            * F.when(is_holdout, 7).otherwise(1),
        }
    )
    for model, upper_bound in ((resolution_chances, 1), (expected_durations, np.inf)):
        original_predictions = collect_rows(
            model(data.facts(), data.agents(), FIRST_SCORED_DAY)
        )
        perturbed_predictions = collect_rows(
            model(perturbed_df, data.agents(), FIRST_SCORED_DAY)
        )
        assert_same_rows(
            [row[::2] for row in original_predictions],
            [row[::2] for row in perturbed_predictions],
        )
        assert original_predictions and all(
            0 < row[2] < upper_bound for row in original_predictions
        )


def test_future_contacts_do_not_leak_into_return_probabilities_or_forecasts(
    spark, awkward_dir
):
    interactions_df = Dataset(spark, awkward_dir).interactions()
    history_dfs = interactions_df, interactions_df.where(F.col("start_time") <= CUTOFF)
    probs = [
        dict(
            row[::2]
            for row in collect_rows(predict_return_probabilities(df, FIRST_SCORED_DAY))
        )
        for df in history_dfs
    ]
    assert probs[1] and probs[1] == pytest.approx(
        {contact_id: probs[0][contact_id] for contact_id in probs[1]}
    )
    assert_same_rows(
        *(
            forecast_volume(df, date(2024, 3, 11)).drop("actual_interactions")
            for df in history_dfs
        )
    )


def test_forecast_from_single_day_covers_every_weekday(spark):
    facts_df = frame(spark, [interaction(f"i{i}") for i in range(3)])
    assert [
        row[3] for row in collect_rows(forecast_volume(facts_df, date(2024, 1, 2)))
    ] == [3.0] * 14


@pytest.mark.parametrize(
    "query",
    [
        predict_resolution,
        predict_duration,
        predict_repeat_contact,
        forecast_issue_volume,
    ]
    + [cluster_agents, agent_adjusted_pace, agent_handoff_rank],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_predictions_are_neutral_without_training_data(spark, empty_dir):
    facts_df = with_measures(frame(spark, [interaction("i1")]))
    agents_df = Dataset(spark, empty_dir).agents()
    assert collect_rows(resolution_chances(facts_df, agents_df, date(2000, 1, 1))) == [
        ("i1", True, 0.5)
    ]


def check_pace(result_df, facts: pd.DataFrame) -> None:
    timed_facts = facts[facts.duration_seconds > 0]
    agent_dummies = pd.get_dummies(timed_facts.agent_id)
    design = np.hstack(
        [agent_dummies, pd.get_dummies(timed_facts.issue_type, dummy_na=True)]
    ).astype(float)
    target = np.log(timed_facts.duration_seconds / 60)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (target - target.mean()),
    )
    fitted = collect_rows(result_df)
    assert {agent: n for agent, n, _ in fitted} == dict(agent_dummies.sum())
    assert {agent: pace for agent, _, pace in fitted} == pytest.approx(
        dict(zip(agent_dummies, np.exp(effects))), rel=1e-3
    )


def test_pace_matches_closed_form_ridge_solution(spark, sample_dir, facts):
    check_pace(agent_adjusted_pace(spark, sample_dir), facts)


def test_pace_on_edge_cases_with_large_input_settings(spark, awkward_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        check_pace(
            agent_adjusted_pace(spark, awkward_dir),
            to_pandas(Dataset(spark, awkward_dir).facts()),
        )


def test_pace_converges_when_agent_and_issue_type_are_nearly_collinear(spark):
    facts_df = spark.range(100_000).selectExpr(
        "string(id % 5) AS agent_id",
        "string(id % 5 + int(id < 25)) AS issue_type",
        "60 * (1 + id % 5) * (1 + id % 3) + 9000 * int(id < 25) AS duration_seconds",
    )
    check_pace(fit_pace_factors(facts_df), to_pandas(facts_df))


def check_ranks(result_df, edges: list[tuple]) -> None:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = pd.DataFrame(0.0, index=nodes, columns=nodes)
    for source, target, weight in edges:
        weights.loc[source, target] += weight
    transitions = weights.div(weights.sum(axis=1), axis=0).fillna(1 / len(nodes))
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    ranks = collect_rows(result_df)
    assert_same_rows(
        [row[:3] for row in ranks],
        zip(nodes, map(int, weights.sum()), map(int, weights.sum(axis=1))),
    )
    assert {row[0]: row[3] for row in ranks} == pytest.approx(
        dict(zip(nodes, expected_ranks)), rel=1e-3
    )
    assert sum(row[3] for row in ranks) == pytest.approx(1, abs=1e-9)


def expected_handoff_edges(facts: pd.DataFrame) -> list[tuple]:
    handoffs = with_next_contact(facts).query(
        "came_back and not resolved and agent_id != next_agent"
    )
    return [
        (source, target, 1)
        for source, target in zip(handoffs.agent_id, handoffs.next_agent)
    ]


def test_handoff_ranks_match_closed_form_solution(spark, sample_dir, facts):
    check_ranks(agent_handoff_rank(spark, sample_dir), expected_handoff_edges(facts))


def test_handoff_ranks_on_edge_cases_with_large_input_settings(spark, awkward_dir):
    edges = expected_handoff_edges(to_pandas(Dataset(spark, awkward_dir).facts()))
    with settings(spark, LARGE_INPUT_SETTINGS):
        check_ranks(agent_handoff_rank(spark, awkward_dir), edges)


def test_pagerank_converges_with_rank_sink_and_dangling_nodes(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 9),
        ("b", "end", 1),
        ("c", "d", 1),
        ("d", "c", 1),
        ("x", "y", 2),
    ]
    check_ranks(pagerank(frame(spark, edges, EDGE_SCHEMA)), edges)


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir, facts):
    result_df = cluster_agents(spark, sample_dir)
    agents = to_pandas(result_df).set_index("agent_id").sort_index()
    timed_facts = (
        facts[facts.duration_seconds > 0]
        .groupby("agent_id")
        .filter(lambda group: len(group) >= 20)
    )
    features = (
        timed_facts.assign(speed=np.log(timed_facts.duration_seconds / 60))
        .groupby("agent_id")[["resolved", "speed"]]
        .mean()
    )
    assert list(agents.index) == list(features.index)
    assert np.allclose(
        agents[["resolution_rate", "typical_minutes"]],
        features.assign(speed=np.exp(features.speed)),
    )

    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(agents.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == agents.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(agents)), agents.segment].sum()
        <= 0.4 * features.size
    )
    assert_same_rows(
        segment_agents(Dataset(spark, sample_dir).facts().repartition(5)), result_df
    )


def test_identical_agents_share_one_segment(spark):
    rows = [interaction(f"i{i}", agent=f"a{i % 3}") for i in range(60)]
    assert [
        row[3]
        for row in collect_rows(segment_agents(with_measures(frame(spark, rows))))
    ] == [0, 0, 0]
