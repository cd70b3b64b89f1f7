"""Performance metrics by team and by supervisor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures
from deskpulse.operators.enrichment import select_agent_teams
from deskpulse.operators.timeline import Timeline
from deskpulse.operators.totals import compute_team_totals

DISPLAY_ROW_LIMIT = 20


def compute_team_metrics(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute dashboard metrics per team. Unknown agents and agents without a team are grouped under a null team."""
    return compute_team_totals(facts, agents).select(
        "team", *measures.dashboard_metrics()
    )


def team_details(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Left join team metrics to supervisors, giving one row per supervisor or a single row for a team without one."""
    return compute_team_metrics(facts, agents).join(supervisors, "team", "left")


def compute_team_coverage(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Full outer join team metrics to supervisors, with the match status in `coverage`."""
    metrics = compute_team_metrics(facts, agents)
    team_supervisors = supervisors.select(
        "team", "supervisor_id", F.col("name").alias("supervisor_name")
    )
    coverage = (
        F.when(F.col("num_interactions").isNull(), "no_interactions")
        .when(F.col("led").isNull(), "no_supervisor")
        .otherwise("both")
    )
    return metrics.join(
        team_supervisors.withColumn("led", F.lit(True)), "team", "full"
    ).select(
        "team",
        coverage.alias("coverage"),
        "supervisor_id",
        "supervisor_name",
        *metrics.drop("team").columns
    )


def compute_supervisor_metrics(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Compute metrics per team and supervisor name, for supervisors with a non-null id.

    An interaction counts once per supervisor, so two supervisors with the same name and team double their row's totals.
    """
    team_supervisors = supervisors.dropna(subset="supervisor_id").select(
        "team", F.col("name").alias("supervisor_name")
    )
    return (
        compute_team_totals(facts, agents)
        .join(team_supervisors, "team")
        .groupBy("team", "supervisor_name")
        .agg(*measures.sum_totals())
        .select("team", "supervisor_name", *measures.dashboard_metrics())
    )


def rank_top_supervisors(
    metrics: DataFrame, top_n: int = DISPLAY_ROW_LIMIT
) -> DataFrame:
    """Return the `top_n` rows of `compute_supervisor_metrics` output by resolution rate, with the rank in `place`."""
    sort_order: list[Column] = [
        F.desc("resolution_rate"),
        F.asc("team"),
        F.asc("supervisor_name"),
    ]
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return metrics.orderBy(*sort_order).limit(top_n).select(rank.alias("place"), "*")


def compute_team_metrics_as_of(
    facts: DataFrame, agents: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute team metrics, attributing each interaction to its agent's team as of the start time.

    Roster rows, updates and interactions are unioned into one timeline per agent, and the team is
    forward-filled onto each interaction. Roster rows have no timestamp and so sort first,
    followed by interactions with a null start time. On equal timestamps, updates precede interactions.
    """
    assignments = (
        updates.dropna(subset="agent_id")
        .unionByName(select_agent_teams(agents), allowMissingColumns=True)
        .select(
            "agent_id",
            F.col("valid_from").alias("at"),
            F.lit(False).alias("is_interaction"),
            "update_id",
            F.col("update_id").cast("string").alias("row_id"),
            F.struct("team").alias("assigned"),
        )
    )
    interactions = facts.select(
        "agent_id",
        F.col("start_time").alias("at"),
        F.lit(True).alias("is_interaction"),
        F.col("interaction_id").alias("row_id"),
        "duration_seconds",
        "resolved",
    )
    events = assignments.unionByName(interactions, allowMissingColumns=True)
    return (
        Timeline.of(
            events, ["agent_id"], ["at", "is_interaction", "update_id", "row_id"]
        )
        .with_filled("current", F.col("assigned"))
        .rows.filter("is_interaction")
        .groupBy(F.col("current.team").alias("team"))
        .agg(*measures.aggregate_facts())
        .select("team", *measures.dashboard_metrics())
    )


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interaction count, mean duration and resolution rate per team."""
    dataset = Dataset(spark, data_dir)
    return compute_team_metrics(dataset.facts(), dataset.agents())


def team_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supervisor coverage, including teams with no supervisor and supervisors with no team interactions."""
    dataset = Dataset(spark, data_dir)
    return compute_team_coverage(
        dataset.facts(), dataset.agents(), dataset.supervisors()
    )


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 team and supervisor pairs by resolution rate."""
    dataset = Dataset(spark, data_dir)
    return rank_top_supervisors(
        compute_supervisor_metrics(
            dataset.facts(), dataset.agents(), dataset.supervisors()
        )
    )


def team_performance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team metrics using each agent's point-in-time team assignment."""
    dataset = Dataset(spark, data_dir)
    return compute_team_metrics_as_of(
        dataset.facts(), dataset.agents(), dataset.agent_updates()
    )
