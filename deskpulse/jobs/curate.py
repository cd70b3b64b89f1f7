"""Write and read the curated tables: cleaned rosters and enriched interactions, partitioned by team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.operators.enrichment import enrich, with_agent_details, with_outcome
from deskpulse.schemas import AGENTS, ENRICHED_INTERACTIONS
from deskpulse.sources.by_team import read_by_team, read_team_partition, write_by_team
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.workspace import new_scratch_path


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interactions that have both mandatory IDs, deduplicated to one full row each."""
    return Dataset(spark, data_dir).interactions()


def store_clean_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated agents with missing names filled, and return the stored table."""
    return _materialize_by_team(
        Dataset(spark, data_dir).agents(),
        _resolve_layout(spark, output_dir).clean_agents,
    )


def store_clean_supervisors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated supervisors with missing names filled, and return the stored table."""
    return _materialize_by_team(
        Dataset(spark, data_dir).supervisors(),
        _resolve_layout(spark, output_dir).clean_supervisors,
    )


def store_enriched_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write interactions enriched with agent, supervisor, duration and status, and return the stored table."""
    dataset = Dataset(spark, data_dir)
    enriched = enrich(dataset.interactions(), dataset.agents(), dataset.supervisors())
    return _materialize_by_team(
        enriched, _resolve_layout(spark, output_dir).enriched_interactions
    )


def read_team_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    team: str | None = "02",
) -> DataFrame:
    """Write all interactions partitioned by team, then read only the given team's partition."""
    dataset = Dataset(spark, data_dir)
    interactions = with_outcome(
        with_agent_details(dataset.interactions(), dataset.agents())
    )
    path = _resolve_layout(spark, output_dir).team_interactions
    write_by_team(interactions, path)
    return read_team_partition(spark, path, interactions.schema, team).select(
        "interaction_id",
        "agent_id",
        "agent_name",
        "team",
        "start_time",
        "interaction_duration",
        "resolution_status",
    )


def read_agent_history(
    spark: SparkSession, layout: StorageLayout, agent_id: str
) -> DataFrame:
    """Read one agent's interactions from the enriched table, removing duplicates from the supervisor join.

    The agent's team is looked up in the roster for partition pruning. Files are sorted by agent, so Parquet's min/max
    statistics let the reader skip row groups and pages that cannot contain the agent.
    """
    agent_filter = F.col("agent_id") == agent_id
    (team,) = (
        read_by_team(spark, layout.clean_agents, AGENTS)
        .filter(agent_filter)
        .agg(F.max("team"))
        .first()
    )
    history = read_team_partition(
        spark, layout.enriched_interactions, ENRICHED_INTERACTIONS, team
    ).filter(agent_filter)
    identity_cols = ("interaction_id", "agent_id", "agent_name", "team")
    detail_cols = ("customer_id", "start_time", "issue_type")
    return history.select(
        *identity_cols, *detail_cols, "interaction_duration", "resolution_status"
    ).distinct()


def read_agent_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agent_id: str = "AG0000002",
) -> DataFrame:
    """Write the roster and enriched interactions, then read one agent's interactions without a full scan."""
    layout = _resolve_layout(spark, output_dir)
    writers = store_clean_agents, store_enriched_interactions
    run_concurrently(
        spark, writers, lambda writer: writer(spark, data_dir, layout.base)
    )
    return read_agent_history(spark, layout, agent_id)


def _resolve_layout(spark: SparkSession, output_dir: str | None) -> StorageLayout:
    return StorageLayout(output_dir or new_scratch_path(spark, "curate"))


def _materialize_by_team(df: DataFrame, path: str) -> DataFrame:
    write_by_team(df, path)
    return read_by_team(df.sparkSession, path, df.schema)
