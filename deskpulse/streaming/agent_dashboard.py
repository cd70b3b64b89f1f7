"""Streaming agent dashboard over a landing directory of cleaned interactions."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.dataset import Dataset
from deskpulse.functions.measures import DASHBOARD_METRICS, with_measures
from deskpulse.plans.agents.dashboard import agent_metrics
from deskpulse.plans.teams.performance import DISPLAY_ROW_LIMIT
from deskpulse.schemas import INTERACTIONS, STRING, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.replay import land_rows, split_rows_into_loads
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sources.workspace import new_scratch_path
from deskpulse.streaming.live import (
    REFRESH_SECONDS,
    REPLAY_LOADS,
    LiveJob,
    replay,
    start_stream,
)


def build_agent_metrics_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply the batch dashboard's aggregation to the landing directory stream. Late data is never dropped."""
    return agent_metrics(
        with_measures(
            read_folder_stream(spark, landing_dir, INTERACTIONS, max_files_per_trigger)
        )
    )


class LiveAgentDashboard(LiveJob):
    """Maintains per-agent metrics from files of cleaned interactions. For an enriched table, see `EnrichedDashboard`."""

    name = "agent_dashboard"
    output_mode = "complete"

    @cached_property
    def table(self) -> SnapshotTable:
        return self._snapshots(
            "dashboard", build_schema(build_schema(agent_id=STRING), DASHBOARD_METRICS)
        )

    def stream(self, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        return build_agent_metrics_stream(
            self.spark, landing_dir, max_files_per_trigger
        )

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.latest():
            # Already written before a restart, but Spark requires the batch to run so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        self.table.replace(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


def start_leaderboard(
    spark: SparkSession,
    landing_dir: str,
    query_name: str = "agent_leaderboard",
    top_n: int = DISPLAY_ROW_LIMIT,
    refresh_seconds: int | None = REFRESH_SECONDS,
) -> StreamingQuery:
    """Start a query that keeps the `top_n` agents by resolved interactions in a memory sink, for frequent polling.

    Unlike the full dashboard, this is small enough to fit in memory. If `refresh_seconds` is None, the query
    stops after processing the available data. Every start reprocesses the whole landing directory.
    """
    top_agents_df = (
        build_agent_metrics_stream(spark, landing_dir)
        .orderBy(F.desc("resolved_interactions"), "agent_id")
        .limit(top_n)
    )
    trigger = (
        {"availableNow": True}
        if refresh_seconds is None
        else {"processingTime": f"{refresh_seconds} seconds"}
    )
    writer = (
        top_agents_df.writeStream.format("memory")
        .outputMode("complete")
        .queryName(query_name)
        .trigger(**trigger)
    )
    return start_stream(
        spark, writer, landing_dir, new_scratch_path(spark, "leaderboard")
    )


def stream_agent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cleaned interactions through the streaming agent dashboard and return the result."""
    job = LiveAgentDashboard(spark, new_scratch_path(spark, "live-agents"))
    return replay(
        job,
        split_rows_into_loads(
            Dataset(spark, data_dir).interactions(), "interaction_id", REPLAY_LOADS
        ),
    )


def stream_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cleaned interactions and return the in-memory table of the top 20 agents by resolved interactions."""
    landing_dir = new_scratch_path(spark, "landing")
    land_rows(Dataset(spark, data_dir).interactions(), landing_dir)
    query = start_leaderboard(spark, landing_dir, refresh_seconds=None)
    query.awaitTermination()
    return spark.table(query.name)
