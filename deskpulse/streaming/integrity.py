"""Data quality metrics for each landing batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.labels import has_mandatory_ids
from deskpulse.schemas import FEED, LONG, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.workspace import materialize, new_scratch_path
from deskpulse.streaming.live import LiveJob, replay_feed


class BatchIntegrity(LiveJob):
    """Tracks the percentages of complete and consistent deliveries per landing batch.

    A complete row has both mandatory IDs. A consistent row is complete, has `end_time >= start_time`, and
    references a known agent. Counts are summed when a landing batch spans several micro-batches.
    """

    name = "batch_integrity"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agents: DataFrame,
        name: str | None = None,
    ):
        super().__init__(spark, folder, name)
        agent_ids = materialize(
            agents.select("agent_id").dropna().distinct(), "agent-ids"
        )
        self.listed_agents = agent_ids.withColumn("listed", F.lit(True))
        counts_schema = build_schema(
            deliveries=LONG, complete_rows=LONG, consistent_rows=LONG
        )
        self.totals = self._totals(
            "batches", build_schema(batch_id=LONG), counts_schema
        )

    def stream(self, landing_dir: str, files_per_refresh: int | None) -> DataFrame:
        return read_folder_stream(
            self.spark, landing_dir, FEED, files_per_refresh
        ).select(
            "batch_id",
            "agent_id",
            has_mandatory_ids().alias("complete"),
            (F.col("end_time") >= F.col("start_time")).alias("in_order"),
        )

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per agent so that high-volume agents do not skew the join.
        counts_df = (
            batch_df.groupBy("batch_id", "agent_id")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if("complete").alias("complete"),
                F.count_if(F.col("complete") & F.col("in_order")).alias("in_order"),
            )
            .join(self.listed_agents, "agent_id", "left")
            .groupBy("batch_id")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.sum("complete").alias("complete_rows"),
                F.sum(F.when(F.col("listed"), F.col("in_order")).otherwise(0)).alias(
                    "consistent_rows"
                ),
            )
        )
        self.totals.add(batch_id, counts_df)

    def read(self) -> DataFrame:
        checks = ("complete", "consistent")
        pct_cols = {
            f"{check}_pct": F.col(f"{check}_rows") * 100 / F.col("deliveries")
            for check in checks
        }
        return self.totals.read().withColumns(pct_cols)


def stream_batch_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the completeness and consistency of each landing batch."""
    dataset = Dataset(spark, data_dir)
    return replay_feed(
        BatchIntegrity(
            spark, new_scratch_path(spark, "live-integrity"), dataset.raw("agents")
        ),
        dataset.feed(),
    )
