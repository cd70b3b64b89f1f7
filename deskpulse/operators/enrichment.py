"""Enriching interactions with agent and supervisor dimensions. All inputs must already be cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import measures
from deskpulse.operators.joins import join_dimension


def select_agent_teams(agents: DataFrame) -> DataFrame:
    return agents.select("agent_id", "team").dropna(subset="agent_id")


def with_team(
    df: DataFrame, agents: DataFrame, row_id: Sequence[str] = ("interaction_id",)
) -> DataFrame:
    """Add the `team` of each row's agent; null if the agent is unknown."""
    return join_dimension(df, select_agent_teams(agents), ["agent_id"], row_id)


def with_hire_date(interactions: DataFrame, agents: DataFrame) -> DataFrame:
    return join_dimension(
        interactions, agents.select("agent_id", "hire_date").dropna(), ["agent_id"]
    )


def with_agent_details(interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Add `agent_name` and `team`; both are null if the agent is unknown."""
    details_df = agents.select(
        "agent_id", F.col("name").alias("agent_name"), "team"
    ).dropna(subset="agent_id")
    return join_dimension(interactions, details_df, ["agent_id"])


def with_supervisors(interactions: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Left join each row to every supervisor of its `team`. A null team matches no supervisor."""
    details_df = supervisors.select(
        "team", "supervisor_id", F.col("name").alias("supervisor_name"), "hire_date"
    )
    return join_dimension(interactions, details_df.dropna(subset="team"), ["team"])


def with_outcome(interactions: DataFrame) -> DataFrame:
    """Add `interaction_duration`, in minutes, and `resolution_status`."""
    return interactions.withColumns(
        {
            "interaction_duration": measures.to_minutes(measures.duration_seconds()),
            "resolution_status": measures.resolution_status(measures.is_resolved()),
        }
    )


def enrich(
    interactions: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Return one enriched row per interaction and team supervisor, or a single row if there is no supervisor."""
    return with_outcome(
        with_supervisors(with_agent_details(interactions, agents), supervisors)
    )
