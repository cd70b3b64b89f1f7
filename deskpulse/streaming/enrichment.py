"""Streaming cleaning and enrichment of interactions, and the agent dashboard built on the enriched table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures
from deskpulse.operators.enrichment import enrich
from deskpulse.schemas import (
    ARRIVAL,
    ENRICHED_INTERACTIONS,
    INTERACTIONS,
    STRING,
    build_schema,
)
from deskpulse.sources.appended import AppendTable
from deskpulse.sources.by_team import read_team_table_stream
from deskpulse.sources.filesystem import make_folder
from deskpulse.sources.replay import land_rows
from deskpulse.sources.running_totals import RunningTotals
from deskpulse.sources.workspace import materialize, new_scratch_path
from deskpulse.streaming.counting import FactChanges, FeedJob
from deskpulse.streaming.live import replay_feed

_STORED_SCHEMA = build_schema(ENRICHED_INTERACTIONS, ARRIVAL)


class LiveEnrichment(FeedJob):
    """Enriches each interaction's first delivery from the cleaned rosters and appends it to a team-partitioned table.

    Cleaned interactions are also accepted. They have no arrival time, so they sort before any delivery of the same ID.

    The rosters are materialized once, so they are not cleaned again for every micro-batch and their sources can be
    replaced while the job runs. The job picks up the new rosters on restart.
    """

    name = "live_interactions"
    only_appends = True
    needs = INTERACTIONS.names[1:]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agents: DataFrame,
        supervisors: DataFrame,
        name: str | None = None,
    ):
        super().__init__(spark, folder, name)
        self.agents = materialize(agents, "agents")
        self.supervisors = materialize(supervisors, "supervisors")
        self.table = AppendTable(
            spark, f"{folder}/enriched", _STORED_SCHEMA, split_by_team=True
        )
        # A downstream dashboard may start streaming from the table before it has any rows.
        make_folder(spark, self.table.rows_path)

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        self.table.append(
            batch_id,
            enrich(changes.added, self.agents, self.supervisors),
            changes.withdrawn,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*ARRIVAL.names)


class EnrichedDashboard(FeedJob):
    """Maintains the agent dashboard from an enriched table written by `LiveEnrichment` or the batch job.

    That table is the only input. Each interaction is counted once, even though it has one row per supervisor of its
    team. An agent with rows in several teams is reported under the team with the most interactions for that agent.
    """

    name = "enriched_agent_dashboard"
    needs = ("agent_id", "team", "duration_seconds", "resolved")

    @cached_property
    def totals(self) -> RunningTotals:
        return self._totals("dashboard", build_schema(agent_id=STRING, team=STRING))

    def deliveries(self, landing_dir: str, files_per_refresh: int | None) -> DataFrame:
        return read_team_table_stream(
            self.spark, landing_dir, _STORED_SCHEMA, files_per_refresh
        )

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        self.totals.add(
            batch_id,
            changes.signed()
            .groupBy("agent_id", "team")
            .agg(*measures.aggregate_facts("weight")),
        )

    def read(self) -> DataFrame:
        primary_team = F.max(F.struct("num_interactions", "team"))["team"].alias("team")
        per_agent_df = (
            self.totals.read()
            .groupBy("agent_id")
            .agg(primary_team, *measures.sum_totals())
        )
        return per_agent_df.select("agent_id", "team", *measures.dashboard_metrics())


def stream_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through streaming enrichment and return the stored table."""
    dataset = Dataset(spark, data_dir)
    job = LiveEnrichment(
        spark,
        new_scratch_path(spark, "live-enrichment"),
        dataset.agents(),
        dataset.supervisors(),
    )
    return replay_feed(job, dataset.feed())


def stream_enriched_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched table, append new interactions from the feed, and return the downstream dashboard."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "live-enriched-dashboard")
    enrichment = LiveEnrichment(
        spark, f"{folder}/enrichment", dataset.agents(), dataset.supervisors()
    )
    dashboard = EnrichedDashboard(spark, f"{folder}/dashboard")
    for load_df in (dataset.interactions(), dataset.feed()):
        land_rows(load_df, f"{folder}/landing")
        enrichment.catch_up(f"{folder}/landing")
        dashboard.catch_up(enrichment.table.rows_path)
    return spark.table(dashboard.name)
