"""Tests for the physical plan properties that determine whether the reports scale."""

import re

import pytest
from pyspark.sql import functions as F

from deskpulse import Dataset
from deskpulse.catalog import get_all_queries
from deskpulse.operators.skew import sample_block_rows
from deskpulse.plans.agents.dashboard import agent_dashboard, agent_recent_interactions
from deskpulse.plans.customers.journeys import customer_cases
from deskpulse.plans.quality.links import check_broken_references
from deskpulse.plans.teams.breakdowns import team_daily_trend
from deskpulse.plans.teams.performance import team_performance
from deskpulse.sql import load_sql_definition
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    at,
    interaction,
    get_physical_plan,
    run_sql,
    settings,
    write_tables,
)

REPORTS = {
    name: query
    for name, query in get_all_queries().items()
    if ".plans." in query.__module__
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, empty_dir, name):
    plan = get_physical_plan(REPORTS[name](spark, empty_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", plan)


def test_agent_dashboard_uses_one_scan_and_two_shuffles(spark, sample_dir):
    plan = get_physical_plan(agent_dashboard(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "PushedFilters: [IsNotNull(interaction_id), IsNotNull(agent_id)]" in plan


def test_deduplication_and_top_n_apply_window_limits_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(agent_recent_interactions(spark, sample_dir))
    assert re.findall(r"WindowGroupLimit .* (\d+), Partial", plan) == ["20", "1"]


def test_cleaning_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(check_broken_references(spark, sample_dir))
    assert "ReadSchema: struct<interaction_id:string,agent_id:string>" in plan


def test_hot_key_sampling_filters_directly_after_scan(spark, sample_dir):
    lines = get_physical_plan(
        sample_block_rows(Dataset(spark, sample_dir).facts(), ["interaction_id"])
    ).splitlines()
    filter_children = [
        child
        for line, child in zip(lines, lines[1:])
        if "Filter " in line and "xxhash64" in line
    ]
    assert filter_children and all("FileScan" in line for line in filter_children)


def test_customer_cases_without_skew_use_one_shuffle_after_cleaning(spark, sample_dir):
    plan = get_physical_plan(customer_cases(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_customer_cases_isolate_skewed_keys_and_clean_once(spark, awkward_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = get_physical_plan(customer_cases(spark, awkward_dir))
    regular_branch, skewed_branch = plan.split("FileScan", 1)
    assert (
        regular_branch.count("Exchange") == 1
        and "_block" in skewed_branch
        and "WindowGroupLimit" not in plan
    )


def test_customer_cases_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    max_partition_sizes = []
    for n_rows in (4_000, 16_000):
        rows = [
            interaction(f"i{n}", f"a{n % 7}", f"c{n // 2}", at(hours=n))
            for n in range(n_rows)
        ]
        data_dir = write_tables(tmp_path / str(n_rows), interactions=rows)
        with settings(
            spark,
            {"spark.sql.shuffle.partitions": "2", "spark.deskpulse.taskBytes": "20000"},
        ):
            cases_df = customer_cases(spark, data_dir)
            assert get_physical_plan(cases_df).count("Exchange") == 2
            max_partition_sizes.append(
                max(
                    row["count"]
                    for row in cases_df.groupBy(F.spark_partition_id())
                    .count()
                    .collect()
                )
            )
            assert_same_rows(
                cases_df, run_sql(load_sql_definition("customer_cases"), data_dir)
            )
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_partition_count_scales_for_skewed_customer_blocks(spark, awkward_dir):
    with settings(
        spark,
        LARGE_INPUT_SETTINGS
        | {"spark.sql.shuffle.partitions": "2", "spark.deskpulse.taskBytes": "2000"},
    ):
        cases_df = customer_cases(spark, awkward_dir)
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"hashpartitioning\(.*_block#\d+, (\d+)\)",
                        get_physical_plan(cases_df),
                    ),
                )
            )
            > 2
        )
        assert_same_rows(
            cases_df, run_sql(load_sql_definition("customer_cases"), awkward_dir)
        )


def test_roster_above_threshold_is_not_broadcast(spark, sample_dir):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert "Broadcast" not in get_physical_plan(team_performance(spark, sample_dir))
        assert re.search(
            r"SortMergeJoin .*agent_id.*_salt",
            get_physical_plan(team_daily_trend(spark, sample_dir)),
        )
