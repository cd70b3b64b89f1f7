"""Team metrics by day, by hour of the week and by issue type. Unknown agents are grouped under a null team."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.totals import sum_by_team


def daily_trend(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute metrics per team and UTC day, with volume and resolution rate over the trailing seven calendar days."""
    window_7d = (
        Window.partitionBy("team")
        .orderBy(F.unix_date("start_date"))
        .rangeBetween(-6, 0)
    )
    total_7d, resolved_7d = (
        F.sum(name).over(window_7d)
        for name in ("num_interactions", "resolved_interactions")
    )
    return (
        with_team(facts.dropna(subset="start_time"), agents)
        .groupBy("team", utc.to_utc_date("start_time").alias("start_date"))
        .agg(*measures.aggregate_facts())
        .select(
            "team",
            "start_date",
            *measures.summary_metrics(),
            total_7d.alias("interactions_7d"),
            (resolved_7d / total_7d).alias("resolution_rate_7d"),
        )
    )


def compute_weekly_pattern(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute metrics per team, weekday and UTC hour, with that hour's share of the team's interactions."""
    share = F.col("num_interactions") / F.sum("num_interactions").over(
        Window.partitionBy("team")
    )
    return (
        with_team(facts.dropna(subset="start_time"), agents)
        .groupBy(
            "team",
            utc.iso_weekday("start_time").alias("iso_weekday"),
            utc.hour_of_day("start_time").alias("hour_of_day"),
        )
        .agg(*measures.aggregate_facts())
        .select(
            "team",
            "iso_weekday",
            "hour_of_day",
            *measures.summary_metrics(),
            share.alias("share_of_team"),
        )
    )


def issue_cube(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute metrics by team and issue type, with subtotals for each and a grand total.

    `grain` distinguishes total rows from null grouping values. Interactions are pre-aggregated by agent
    and issue type before the roster join, then by team and issue type before the cube.
    """
    grains = F.lit(["team_issue", "team", "issue", "all"])
    return (
        sum_by_team(
            facts.groupBy("agent_id", "issue_type").agg(*measures.aggregate_facts()),
            agents,
            "issue_type",
        )
        .cube("team", "issue_type")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            *measures.sum_totals(),
        )
        .select("grain", "team", "issue_type", *measures.dashboard_metrics())
    )


def team_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily team metrics with a trailing seven-day resolution rate."""
    dataset = Dataset(spark, data_dir)
    return daily_trend(dataset.facts(), dataset.agents())


def hour_of_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's workload by weekday and hour for shift planning."""
    dataset = Dataset(spark, data_dir)
    return compute_weekly_pattern(dataset.facts(), dataset.agents())


def team_issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics by team and issue type, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return issue_cube(dataset.facts(), dataset.agents())
