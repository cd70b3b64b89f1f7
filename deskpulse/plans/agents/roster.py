"""Current supervisor assignments and team membership history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.operators.cleaning import first_per_key
from deskpulse.operators.enrichment import select_agent_teams
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.timeline import Timeline
from deskpulse.sources.workspace import materialize


def build_roster_workload(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Join each roster agent to their workload and each of their team's supervisors, keeping agents with no interactions."""
    workload = facts.groupBy("agent_id").agg(
        F.count("*").alias("handled"), F.max("start_time").alias("last_start")
    )
    agents_with_workload = agents.dropna(subset="agent_id").join(
        workload, "agent_id", "left"
    )
    team_supervisors = supervisors.select(
        "team", "supervisor_id", F.col("name").alias("supervisor_name")
    ).dropna(subset="team")
    return join_dimension(
        agents_with_workload, team_supervisors, ["team"], row_id=["agent_id"]
    ).select(
        "agent_id",
        F.col("name").alias("agent_name"),
        "team",
        "supervisor_id",
        "supervisor_name",
        F.zeroifnull("handled").alias("num_interactions"),
        "last_start",
    )


def build_team_periods(agents: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period that an agent spent in one team.

    The roster row is the initial version (`valid_from` null) and the last period is open-ended (`valid_to`
    null). Updates with the same agent and `valid_from` are deduplicated, keeping the highest `update_id`.
    """
    deduplicated_updates = first_per_key(
        updates.dropna(subset="agent_id"),
        ["agent_id", "valid_from"],
        [F.desc("update_id")],
    )
    versions = deduplicated_updates.select(
        "agent_id", "team", "valid_from", "update_id"
    ).unionByName(select_agent_teams(agents), allowMissingColumns=True)
    key = ["agent_id"]
    order = ["valid_from", "update_id"]
    # Wrapping the team in a struct distinguishes "no previous version" from "previous version with a null team".
    with_previous_team = (
        Timeline.of(versions, key, order).with_previous("before", F.struct("team")).rows
    )
    team_changes = materialize(
        with_previous_team.filter(~F.col("before").eqNullSafe(F.struct("team"))).drop(
            "before"
        ),
        "team-moves",
    )
    periods = (
        Timeline.of(team_changes, key, order)
        .with_next("valid_to", "valid_from")
        .with_row_number("period_no")
        .rows
    )
    return periods.select(
        "agent_id", F.col("period_no").cast("int"), "team", "valid_from", "valid_to"
    )


def agent_supervisor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all agents with their supervisors and workload."""
    dataset = Dataset(spark, data_dir)
    return build_roster_workload(
        dataset.facts(up_to="start_time"), dataset.agents(), dataset.supervisors()
    )


def agent_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agent's team assignments and their validity periods."""
    dataset = Dataset(spark, data_dir)
    return build_team_periods(dataset.agents(), dataset.agent_updates())
