"""Streaming team metrics from the feed: running totals and hourly aggregates."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.enrichment import select_agent_teams, with_team
from deskpulse.operators.totals import compute_team_totals
from deskpulse.schemas import INTERACTIONS, LONG, STRING, TIMESTAMP, build_schema
from deskpulse.sources.appended import AppendTable
from deskpulse.sources.filesystem import is_committed
from deskpulse.sources.tables import read_table, write_table
from deskpulse.sources.workspace import new_scratch_path
from deskpulse.streaming.counting import FactChanges, FeedJob
from deskpulse.streaming.live import replay_feed

ALLOWED_LATENESS_SECONDS = 2 * utc.HOUR


class LiveTeamDashboard(FeedJob):
    """Aggregates metrics per team. A correction replaces earlier versions of the interaction, even across teams."""

    name = "supervisor_dashboard"
    counts = "last"
    needs = ("agent_id", "duration_seconds", "resolved")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agents: DataFrame,
        name: str | None = None,
    ):
        super().__init__(spark, folder, name)
        self.agents = _get_or_create_roster_snapshot(agents, folder)
        self.totals = self._totals("dashboard", build_schema(team=STRING))

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        self.totals.add(
            batch_id,
            compute_team_totals(changes.signed(), self.agents, weight="weight"),
        )

    def read(self) -> DataFrame:
        return self.totals.read().select("team", *measures.dashboard_metrics())


class LiveHourlyMetrics(FeedJob):
    """Aggregates metrics by team and UTC hour of `end_time`, with two hours of allowed lateness.

    Interactions that arrive later than that, or have no end time, are quarantined in the `set_aside`
    table. Lateness is computed per record from `end_time` and `ingested_at`. A watermark would make
    it depend on micro-batch boundaries, and would drop late records.
    """

    name = "hourly_team_metrics"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agents: DataFrame,
        name: str | None = None,
    ):
        super().__init__(spark, folder, name)
        self.agents = _get_or_create_roster_snapshot(agents, folder)
        self.totals = self._daily_totals(
            "hours", build_schema(team=STRING, hour_start=TIMESTAMP), "hour_start"
        )
        self.set_aside = AppendTable(
            spark,
            f"{folder}/set_aside",
            build_schema(INTERACTIONS, ingested_at=TIMESTAMP, delivery_id=LONG),
        )

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        is_on_time = utc.is_within_seconds(
            "end_time", "ingested_at", ALLOWED_LATENESS_SECONDS
        )
        self.set_aside.append(
            batch_id, changes.added.filter(~is_on_time), changes.withdrawn
        )
        on_time_df = with_team(changes.signed().filter(is_on_time), self.agents)
        hourly_groups = on_time_df.groupBy(
            "team", utc.truncate_to_hour("end_time").alias("hour_start")
        )
        self.totals.add(
            batch_id, hourly_groups.agg(*measures.aggregate_facts("weight"))
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "team", "hour_start", *measures.summary_metrics()
        )


def _get_or_create_roster_snapshot(agents: DataFrame, folder: str) -> DataFrame:
    """Return the job's snapshot of the agent-to-team mapping, creating it on the first run.

    Without a fixed mapping, a fact could be retracted from a team it was never counted in.
    """
    agent_teams = select_agent_teams(agents)
    path = f"{folder}/roster"
    if is_committed(agents.sparkSession, path):
        return read_table(agents.sparkSession, path, agent_teams.schema)
    return write_table(agent_teams, path)


def stream_supervisor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the team dashboard job and return the result."""
    dataset = Dataset(spark, data_dir)
    return replay_feed(
        LiveTeamDashboard(
            spark, new_scratch_path(spark, "live-teams"), dataset.agents()
        ),
        dataset.feed(),
    )


def stream_hourly_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through the hourly team metrics job and return the result."""
    dataset = Dataset(spark, data_dir)
    return replay_feed(
        LiveHourlyMetrics(
            spark, new_scratch_path(spark, "live-hours"), dataset.agents()
        ),
        dataset.feed(),
    )
