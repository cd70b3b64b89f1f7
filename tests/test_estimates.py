"""Validate sketch estimates and samples against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from deskpulse import Dataset
from deskpulse.operators.enrichment import with_team
from deskpulse.plans.agents.dashboard import sample_monthly_interactions, review_sample
from deskpulse.plans.customers.summary import (
    approx_customer_reach,
    approx_frequent_customers,
    find_frequent_customers,
)
from deskpulse.plans.workload.durations import (
    approx_agent_duration_quantiles,
    estimate_quantiles_by_agent,
)
from tests.support import assert_same_rows, frame, interaction, collect_rows, settings


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data(spark, request) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def test_reach_is_within_five_percent(spark, data):
    customers = defaultdict(list)
    contacts_df = with_team(data.facts(), data.agents()).select(
        "team", "start_time", "customer_id"
    )
    for team, start, customer in collect_rows(contacts_df):
        if start and customer is not None:
            for week in (start.date() - timedelta(start.weekday()), None):
                customers[team, week].append(customer)

    reach = collect_rows(approx_customer_reach(spark, data.folder))
    assert_same_rows(
        [row[:3] for row in reach],
        [(*group, len(ids)) for group, ids in customers.items()],
    )
    for team, week, _, estimate in reach:
        assert estimate == pytest.approx(len(set(customers[team, week])), rel=0.05)


def check_frequent_customers(result_df, facts_df) -> None:
    counts = Counter(
        customer for customer, in collect_rows(facts_df.select("customer_id").dropna())
    )
    total = counts.total()
    estimates = collect_rows(result_df)
    assert {row[0] for row in estimates} >= {
        customer for customer, count in counts.items() if count * 1000 >= total
    }
    for customer, estimate, reported_total in estimates:
        assert reported_total == total and counts[customer] * 2000 >= total
        assert 0 <= estimate - counts[customer] <= total / 2000


def test_frequent_customers(spark, data):
    check_frequent_customers(
        approx_frequent_customers(spark, data.folder), data.facts()
    )


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    """Ten customers are exactly at the frequency threshold and ten are just below half of it."""
    facts_df = spark.range(600_000).selectExpr(
        "CASE WHEN id < 6000 THEN concat('at', id % 10) WHEN id < 8990 THEN concat('below', id % 10)"
        " WHEN id < 200000 THEN '' ELSE string(id) END AS customer_id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        check_frequent_customers(
            find_frequent_customers(facts_df.repartition(12)), facts_df
        )


def check_quantiles(result_df, facts_df) -> None:
    durations = defaultdict(list)
    for agent, seconds in collect_rows(
        facts_df.select("agent_id", "duration_seconds").dropna()
    ):
        durations[agent].append(seconds / 60)
    estimates = collect_rows(result_df)
    assert_same_rows(
        [row[:2] for row in estimates],
        [(agent, len(minutes)) for agent, minutes in durations.items()],
    )
    for agent, n, *values in estimates:
        sorted_durations = sorted(durations[agent])
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.95), values):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert (
                sorted_durations[min_rank - 1]
                <= value
                <= sorted_durations[max_rank - 1]
            )


def test_quantile_rank_error_is_within_one_percent(spark, data):
    check_quantiles(approx_agent_duration_quantiles(spark, data.folder), data.facts())


def test_quantiles_when_agent_row_count_exceeds_sketch_capacity(spark):
    facts_df = spark.range(400_000, numPartitions=16).selectExpr(
        "'bot' AS agent_id", "id * id - 500 AS duration_seconds"
    )
    check_quantiles(estimate_quantiles_by_agent(facts_df), facts_df)


def test_samples_up_to_five_distinct_interactions_per_agent_month(spark, data):
    groups = defaultdict(set)
    interactions_df = (
        data.facts().select("agent_id", "start_time", "interaction_id").dropna()
    )
    for agent, start, interaction_id in collect_rows(interactions_df):
        groups[agent, start.date().replace(day=1)].add(interaction_id)

    sample = collect_rows(review_sample(spark, data.folder))
    expected = [
        (*group, draw + 1, len(ids))
        for group, ids in groups.items()
        for draw in range(min(5, len(ids)))
    ]
    assert_same_rows(
        [(agent, month, draw, size) for agent, month, draw, _, size in sample], expected
    )
    assert all(row[3] in groups[row[:2]] for row in sample)
    assert len({row[3] for row in sample}) == len(sample)


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [interaction(f"i{i}") for i in range(200)]
    sample = collect_rows(sample_monthly_interactions(frame(spark, rows)))
    assert_same_rows(
        sample_monthly_interactions(frame(spark, rows[::-1]).repartition(3)), sample
    )
    assert set(
        collect_rows(sample_monthly_interactions(frame(spark, rows), seed=43))
    ) != set(sample)


def test_sampling_is_uniform_within_groups(spark):
    facts_df = spark.range(40_000).selectExpr(
        "string(id div 20) AS agent_id",
        "string(id) AS interaction_id",
        "timestamp_seconds(id % 20) AS start_time",
    )
    sample_counts = (
        sample_monthly_interactions(facts_df)
        .groupBy(F.col("interaction_id").cast("int") % 20)
        .count()
        .collect()
    )
    assert len(sample_counts) == 20 and all(
        420 < row["count"] < 580 for row in sample_counts
    )
