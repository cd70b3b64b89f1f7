"""Team and agent occupancy metrics.

Spans are split at UTC midnight and pre-aggregated per second before any window function runs. This
limits each window partition to one row per second of one day, regardless of agent or team volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.spans import (
    split_into_slots,
    to_boundary_events,
    get_valid_spans,
)


def compute_workload_by_slot(
    facts: DataFrame, agents: DataFrame, slot_seconds: int = 30 * utc.MINUTE
) -> DataFrame:
    """Compute started interactions, active interactions and handled seconds per team and time slot."""
    return (
        split_into_slots(with_team(get_valid_spans(facts), agents), slot_seconds)
        .groupBy("team", F.timestamp_seconds("slot").alias("slot_start"))
        .agg(
            F.count_if(F.col("span_start") >= F.col("slot")).alias(
                "started_interactions"
            ),
            F.count("*").alias("active_interactions"),
            F.sum(F.col("piece_end") - F.col("piece_start")).alias("handled_seconds"),
        )
    )


def compute_daily_busy_time(facts: DataFrame) -> DataFrame:
    """Compute handled seconds, busy seconds (overlaps counted once) and the longest idle gap per agent and day."""
    start = F.col("piece_start")
    end = F.col("piece_end")
    spans_by_start = (
        split_into_slots(get_valid_spans(facts), utc.DAY)
        .groupBy("agent_id", "slot", "piece_start")
        .agg(F.sum(end - start).alias("handled"), F.max(end).alias("piece_end"))
    )
    preceding_window = (
        Window.partitionBy("agent_id", "slot")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    busy_until = F.col("busy_until")
    return (
        spans_by_start.withColumn(
            "busy_until", F.coalesce(F.max(end).over(preceding_window), start)
        )
        .groupBy("agent_id", "slot")
        .agg(
            utc.epoch_seconds_to_date(F.col("slot")).alias("work_date"),
            F.sum("handled").alias("handled_seconds"),
            F.sum(F.greatest(end, busy_until) - F.greatest(start, busy_until)).alias(
                "busy_seconds"
            ),
            F.max(start - busy_until).alias("longest_idle_seconds"),
        )
        .drop("slot")
    )


def compute_daily_peak_concurrency(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute peak concurrent interactions per team and day, and when the peak was first reached."""
    deltas = (
        to_boundary_events(with_team(get_valid_spans(facts), agents))
        .groupBy("team", "slot", "second")
        .agg(F.sum("change").alias("change"))
    )
    return (
        deltas.withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("team", "slot").orderBy("second")),
        )
        .groupBy("team", "slot")
        .agg(
            utc.epoch_seconds_to_date(F.col("slot")).alias("work_date"),
            F.max("open").alias("peak_open"),
            F.timestamp_seconds(
                F.max_by("second", F.struct("open", -F.col("second")))
            ).alias("peak_at"),
        )
        .drop("slot")
    )


def half_hour_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handling time per team and half hour for staffing planning."""
    dataset = Dataset(spark, data_dir)
    return compute_workload_by_slot(dataset.facts(up_to="end_time"), dataset.agents())


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily busy time per agent, counting overlapping time once."""
    return compute_daily_busy_time(Dataset(spark, data_dir).facts(up_to="end_time"))


def team_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent interactions per team and day."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_peak_concurrency(
        dataset.facts(up_to="end_time"), dataset.agents()
    )
