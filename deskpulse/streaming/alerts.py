"""Streaming alerts for issue types with a low resolution rate and for interactions that are not closed in time."""

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.schemas import FEED, STRING, TIMESTAMP, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.running_totals import DailyTotals
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sources.workspace import materialize, new_scratch_path
from deskpulse.streaming.counting import FactChanges, FeedJob
from deskpulse.streaming.live import LiveJob, replay_feed


class ResolutionAlerts(FeedJob):
    """Flags issue types whose resolution rate is below the threshold in an `end_time` window that slides hourly.

    Each micro-batch updates the totals of the windows it affects, regardless of their age. Alerts are the
    windows currently below the threshold, so an alert clears if late data raises the rate enough.
    """

    name = "resolution_alerts"
    needs = ("end_time", "issue_type", "duration_seconds", "resolved")
    window_hours = 6
    fewest_interactions = 5
    lowest_rate = 0.5

    @cached_property
    def windows(self) -> DailyTotals:
        return self._daily_totals(
            "windows",
            build_schema(issue_type=STRING, window_start=TIMESTAMP),
            "window_start",
        )

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        # Pre-aggregate by hour so that the sliding window replicates hourly totals instead of individual interactions.
        hourly_totals_df = (
            changes.signed()
            .dropna(subset=["issue_type", "end_time"])
            .groupBy("issue_type", utc.truncate_to_hour("end_time").alias("hour"))
            .agg(*measures.aggregate_facts("weight"))
        )
        sliding_window = F.window("hour", f"{self.window_hours} hours", "1 hour")
        window_totals_df = hourly_totals_df.groupBy(
            "issue_type", sliding_window.start.alias("window_start")
        ).agg(*measures.sum_totals())
        self.windows.add(batch_id, window_totals_df)

    def read(self) -> DataFrame:
        return (
            self.windows.read()
            .select(
                "issue_type",
                "window_start",
                "num_interactions",
                measures.resolution_rate(),
            )
            .filter(F.col("num_interactions") >= self.fewest_interactions)
            .filter(F.col("resolution_rate") < self.lowest_rate)
        )


class UnclosedAlerts(LiveJob):
    """Flags interactions that first arrived with no `end_time` and got no closing record within the grace period.

    The clock is the feed's maximum `ingested_at` so far. The `watched` table holds the interactions
    that have not been closed in time, and each becomes an alert once the clock passes its deadline.
    """

    name = "unclosed_interactions"
    grace_seconds = 30 * utc.MINUTE

    @cached_property
    def watched(self) -> SnapshotTable:
        return self._snapshots(
            "watched",
            build_schema(
                interaction_id=STRING,
                agent_id=STRING,
                opened_at=TIMESTAMP,
                deadline=TIMESTAMP,
            ),
        )

    @cached_property
    def clock(self) -> SnapshotTable:
        return self._snapshots("clock", build_schema(now=TIMESTAMP))

    def stream(self, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        is_open = F.isnull("end_time")
        # Deliveries missing either ID are grouped under the null key. They only advance the clock.
        grouping_key = F.when(F.isnotnull("agent_id"), F.col("interaction_id"))
        return (
            read_folder_stream(self.spark, landing_dir, FEED, max_files_per_trigger)
            .groupBy(grouping_key.alias("interaction_id"))
            .agg(
                F.min(
                    F.struct(
                        "ingested_at",
                        "delivery_id",
                        "agent_id",
                        is_open.alias("is_open"),
                    )
                ).alias("first"),
                F.min(F.when(~is_open, F.col("ingested_at"))).alias("closed_at"),
                F.bool_or(is_open).alias("ever_open"),
                F.max("ingested_at").alias("now"),
            )
        )

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        closed_in_time = utc.is_within_seconds(
            "first.ingested_at", "closed_at", self.grace_seconds
        )
        updates_df = materialize(
            batch_df.observe(observation, F.max(F.unix_micros("now")).alias("micros"))
            .filter(F.col("ever_open") & F.isnotnull("interaction_id"))
            .select(
                "interaction_id",
                "first.agent_id",
                F.col("first.ingested_at").alias("opened_at"),
                utc.add_seconds("first.ingested_at", self.grace_seconds).alias(
                    "deadline"
                ),
                (F.col("first.is_open") & ~closed_in_time).alias("unclosed"),
            ),
            "judged",
        )
        unchanged_df = self.watched.read().join(updates_df, "interaction_id", "anti")
        self.watched.replace(
            batch_id,
            unchanged_df.unionByName(updates_df.filter("unclosed").drop("unclosed")),
        )
        # Advance the clock last, so that no reader sees a deadline expire before it sees the closing record.
        max_ingested_at = F.timestamp_micros(
            F.lit(observation.get["micros"]).cast("long")
        )
        self.clock.replace(
            batch_id,
            self.clock.read().agg(
                F.greatest(F.max("now"), max_ingested_at).alias("now")
            ),
        )

    def read(self) -> DataFrame:
        now = self.clock.read().agg(F.max("now")).scalar()
        return self.watched.read().filter(F.col("deadline") < now)


def stream_resolution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the six-hour windows in which an issue type's resolution rate was below 50%."""
    return replay_feed(
        ResolutionAlerts(spark, new_scratch_path(spark, "live-resolution")),
        Dataset(spark, data_dir).feed(),
    )


def stream_unclosed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the open interactions that were not closed within 30 minutes."""
    return replay_feed(
        UnclosedAlerts(spark, new_scratch_path(spark, "live-unclosed")),
        Dataset(spark, data_dir).feed(),
    )
