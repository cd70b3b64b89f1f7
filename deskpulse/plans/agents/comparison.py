"""Compare agent performance by team, issue mix and tenure."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.enrichment import select_agent_teams, with_hire_date
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.totals import agent_totals
from deskpulse.sources.workspace import materialize, materialize_for_broadcast


def rank_within_team(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Rank agents within each team by resolution rate and add the team's overall rate. Ties share a rank.

    Team size grows with the roster, so ranks are computed over each team's distinct rates and joined back.
    """
    members = materialize(
        agent_totals(facts)
        .join(select_agent_teams(agents).dropna(), "agent_id")
        .select("*", measures.resolution_rate()),
        "team-members",
    )
    team_window = Window.partitionBy("team")
    higher_rates_window = team_window.orderBy(F.desc("resolution_rate")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rate_ranks = (
        members.groupBy("team", "resolution_rate")
        .agg(F.count("*").alias("agents"), *measures.sum_totals())
        .select(
            "team",
            "resolution_rate",
            (F.zeroifnull(F.sum("agents").over(higher_rates_window)) + 1)
            .cast("int")
            .alias("team_rank"),
            F.sum("agents").over(team_window).alias("team_agents"),
            (
                F.sum("resolved_interactions").over(team_window)
                / F.sum("num_interactions").over(team_window)
            ).alias("team_resolution_rate"),
        )
    )
    agent_rates = members.select(
        "agent_id", "team", "num_interactions", "resolution_rate"
    )
    return join_dimension(
        agent_rates,
        materialize_for_broadcast(rate_ranks, "standings"),
        ["team", "resolution_rate"],
        row_id=["agent_id"],
    )


def compute_resolution_index(facts: DataFrame) -> DataFrame:
    """Compare each agent's resolved count with the count expected from the overall rate for each issue type.

    A `resolution_index` above 1 means the agent resolved more than their issue mix predicts.
    """
    agent_issue_totals = materialize(
        facts.groupBy("agent_id", "issue_type").agg(*measures.aggregate_facts()),
        "agent-issues",
    )
    issue_rates = (
        agent_issue_totals.groupBy("issue_type")
        .agg(*measures.sum_totals())
        .select("issue_type", measures.resolution_rate())
    )
    return (
        join_dimension(
            agent_issue_totals,
            materialize_for_broadcast(issue_rates, "issue-rates"),
            ["issue_type"],
            row_id=["agent_id", "issue_type"],
        )
        .groupBy("agent_id")
        .agg(
            F.sum("num_interactions").alias("num_interactions"),
            F.sum("resolved_interactions").alias("resolved_interactions"),
            F.sum(F.col("num_interactions") * F.col("resolution_rate")).alias(
                "expected_resolved"
            ),
        )
        .withColumn(
            "resolution_index",
            F.try_divide("resolved_interactions", "expected_resolved"),
        )
    )


def compute_metrics_by_tenure(
    facts: DataFrame, agents: DataFrame, band_days: int = 90
) -> DataFrame:
    """Compute metrics by tenure band: the number of full `band_days` periods from hire date to interaction.

    The band is null if tenure is unknown or negative.
    """
    return (
        with_hire_date(facts, agents)
        .groupBy(_tenure_band(band_days).alias("tenure_band"), "agent_id")
        .agg(*measures.aggregate_facts())
        .groupBy("tenure_band")
        .agg(F.count("*").alias("num_agents"), *measures.sum_totals())
        .select("tenure_band", "num_agents", *measures.summary_metrics())
    )


def rank_top_agents_by_issue(
    facts: DataFrame, top_n: int = 5, z_score: float = 2.0, min_interactions: int = 5
) -> DataFrame:
    """Return the `top_n` agents for each issue type, with their rank as `place`.

    Agents need at least `min_interactions` interactions and one resolution for that issue type.
    They are ranked by `assured_rate`, the lower bound of the Wilson score interval for their
    resolution rate, so that 40 resolved out of 50 ranks above 5 out of 5.
    """
    handled_count = F.col("num_interactions")
    resolved_count = F.col("resolved_interactions")
    margin = z_score * F.sqrt(
        resolved_count / handled_count * (handled_count - resolved_count)
        + z_score**2 / 4
    )
    wilson_lower_bound = (resolved_count + z_score**2 / 2 - margin) / (
        handled_count + z_score**2
    )
    rank_window = Window.partitionBy("issue_type").orderBy(
        F.desc("assured_rate"), "agent_id"
    )
    return (
        facts.dropna(subset="issue_type")
        .groupBy("issue_type", "agent_id")
        .agg(*measures.aggregate_facts())
        .filter((resolved_count > 0) & (handled_count >= min_interactions))
        .select(
            "issue_type",
            "agent_id",
            handled_count,
            measures.resolution_rate(),
            wilson_lower_bound.alias("assured_rate"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )


def _tenure_band(band_days: int) -> Column:
    band_micros = band_days * utc.DAY * utc.MICROS
    tenure_micros = F.unix_micros("start_time") - F.unix_micros("hire_date")
    return F.when(
        tenure_micros >= 0, utc.floor_to(tenure_micros, band_micros) / band_micros
    ).cast("int")


def agent_rank_in_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's rank within their team by resolution rate."""
    dataset = Dataset(spark, data_dir)
    return rank_within_team(dataset.facts(), dataset.agents())


def agent_mix_adjusted_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's actual and expected resolutions, given their issue mix."""
    return compute_resolution_index(Dataset(spark, data_dir).facts())


def tenure_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution rate and duration by 90-day tenure band."""
    dataset = Dataset(spark, data_dir)
    return compute_metrics_by_tenure(dataset.facts(), dataset.agents())


def routing_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five agents most likely to resolve each issue type, for routing difficult cases."""
    return rank_top_agents_by_issue(Dataset(spark, data_dir).facts())
