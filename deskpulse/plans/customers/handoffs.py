"""Handoff reports. A handoff is an unresolved contact whose follow-up is handled by another agent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.enrichment import select_agent_teams
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.pagerank import pagerank
from deskpulse.plans.customers.journeys import FOLLOW_UP_SECONDS, build_journey_timeline
from deskpulse.sources.workspace import materialize


def build_handoff_edges(facts: DataFrame) -> DataFrame:
    """Count `handoffs` per `source` and `target` agent, and how many of them the target resolved."""
    return (
        build_journey_timeline(facts)
        .with_previous("earlier", F.struct("agent_id", "start_time", "resolved"))
        .rows.filter(
            ~F.col("earlier.resolved")
            & (F.col("earlier.agent_id") != F.col("agent_id"))
            & utc.is_within_seconds(
                "earlier.start_time", "start_time", FOLLOW_UP_SECONDS
            )
        )
        .groupBy(
            F.col("earlier.agent_id").alias("source"), F.col("agent_id").alias("target")
        )
        .agg(
            F.count("*").alias("handoffs"),
            F.count_if("resolved").alias("resolved_after"),
        )
    )


def count_team_handoffs(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Count handoffs per team pair. The roster is joined to the edges, as there are far fewer edges than contacts."""
    edges = materialize(build_handoff_edges(facts), "handoffs")
    for agent_col, team_col in (("source", "from_team"), ("target", "to_team")):
        edges = join_dimension(
            edges,
            select_agent_teams(agents).toDF(agent_col, team_col),
            [agent_col],
            row_id=["source", "target"],
        )
    return (
        edges.groupBy("from_team", "to_team")
        .agg(
            F.sum("handoffs").alias("handoffs"),
            F.sum("resolved_after").alias("resolved_after"),
        )
        .withColumn(
            "share_of_source",
            F.col("handoffs") / F.sum("handoffs").over(Window.partitionBy("from_team")),
        )
    )


def rank_by_handoffs(facts: DataFrame) -> DataFrame:
    """Compute each agent's PageRank in the handoff graph. High scores show where unresolved contacts accumulate."""
    edges = build_handoff_edges(facts).select(
        "source", "target", F.col("handoffs").alias("weight")
    )
    return pagerank(edges).toDF("agent_id", "handoffs_in", "handoffs_out", "score")


def team_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handoffs of unresolved contacts by source and target team."""
    dataset = Dataset(spark, data_dir)
    return count_team_handoffs(dataset.facts(), dataset.agents())


def agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents by the handoffs they receive, directly or through other agents."""
    return rank_by_handoffs(Dataset(spark, data_dir).facts())
