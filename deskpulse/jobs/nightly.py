"""Publish the nightly reports from a shared set of cleaned inputs.

Deduplication shuffles every interaction and dominates the cost of a standalone report.
This job does it once and materializes the result, so each report reads only the columns it needs.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.plans.agents.comparison import rank_within_team
from deskpulse.plans.agents.dashboard import agent_metrics, latest_per_agent
from deskpulse.plans.customers.journeys import open_journeys
from deskpulse.plans.quality.links import broken_links
from deskpulse.plans.teams.breakdowns import daily_trend, issue_cube
from deskpulse.plans.teams.performance import team_details
from deskpulse.plans.workload.spikes import volume_spikes
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import materialize, new_scratch_path, temporary_scratch


def get_report_builders(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report, keyed by the name of the equivalent standalone query."""
    return {
        "agent_dashboard": partial(agent_metrics, facts),
        "agent_recent_interactions": partial(latest_per_agent, facts),
        "agent_rank_in_team": partial(rank_within_team, facts, agents),
        "detailed_team_report": partial(team_details, facts, agents, supervisors),
        "team_daily_trend": partial(daily_trend, facts, agents),
        "team_issue_totals": partial(issue_cube, facts, agents),
        "issue_volume_spikes": partial(volume_spikes, facts),
        "unresolved_backlog": partial(open_journeys, facts, agents),
        "check_broken_references": partial(broken_links, facts, agents, supervisors),
    }


def publish_reports(dataset: Dataset, layout: StorageLayout) -> dict[str, DataFrame]:
    """Overwrite each report under `reports/nightly`, and return the stored tables by name."""
    spark = dataset.spark
    inputs = {
        "facts": dataset.facts(),
        "agents": dataset.agents(),
        "supervisors": dataset.supervisors(),
    }
    with temporary_scratch(spark):
        builders = get_report_builders(
            **run_concurrently(
                spark, inputs, lambda name: materialize(inputs[name], name)
            )
        )
        return run_concurrently(
            spark,
            builders,
            lambda name: write_table(
                builders[name](), layout.report(f"nightly/{name}")
            ),
        )


def nightly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the inputs once, publish the nightly reports, and return each report's row count."""
    reports = publish_reports(
        Dataset(spark, data_dir),
        StorageLayout(output_dir or new_scratch_path(spark, "nightly")),
    )
    row_counts = (
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
