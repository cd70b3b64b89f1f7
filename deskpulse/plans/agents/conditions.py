"""Agent performance by working conditions: concurrent chats, long shifts and team transfers.

Interactions are pre-aggregated per agent and second or hour, so window size is bounded by the time range even for
the busiest agent. Automated agents are reported separately, as they would dominate the high bands and bias the trend.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.functions.labels import AUTOMATED_AGENTS, is_automated
from deskpulse.operators.spans import to_boundary_events, get_valid_spans
from deskpulse.operators.timeline import Timeline
from deskpulse.plans.agents.roster import build_team_periods


def compute_metrics_by_concurrency(
    facts: DataFrame, automated_agents: Collection[str] = AUTOMATED_AGENTS
) -> DataFrame:
    """Compute metrics by the number of other contacts the agent had open when each contact started."""
    start_flag = (F.col("second") == F.col("span_start")).cast("int")
    open_count = F.sum("change").over(
        Window.partitionBy("agent_id", "slot").orderBy("second")
    )
    return (
        to_boundary_events(get_valid_spans(facts))
        .withColumn("begins", start_flag)
        .groupBy("agent_id", "slot", "second")
        .agg(F.sum("change").alias("change"), *measures.aggregate_facts("begins"))
        .withColumn("others_open", open_count - 1)
        .transform(
            _compute_metrics_by_condition, is_automated(automated_agents), "others_open"
        )
    )


def compute_metrics_by_shift_hour(
    facts: DataFrame,
    automated_agents: Collection[str] = AUTOMATED_AGENTS,
    min_gap_hours: int = 4,
) -> DataFrame:
    """Compute metrics by clock hour of the agent's shift (1-based). Automated agents have no shifts and get a null hour.

    Shifts are inferred: a new one begins after at least `min_gap_hours` clock hours in which no contact started.
    """
    hour = F.col("hour")
    automated = is_automated(automated_agents)
    agent_window = Window.partitionBy("agent_id").orderBy(hour)
    is_same_shift = (hour - F.lag(hour).over(agent_window) <= min_gap_hours).eqNullSafe(
        True
    )
    shift_hour = hour - F.max("opening_hour").over(agent_window) + 1
    return (
        facts.dropna(subset="start_time")
        .groupBy(
            "agent_id", F.floor(F.unix_seconds("start_time") / utc.HOUR).alias("hour")
        )
        .agg(*measures.aggregate_facts())
        .withColumn("opening_hour", F.when(~is_same_shift, hour))
        .withColumn("hour_of_shift", F.when(~automated, shift_hour).cast("int"))
        .transform(_compute_metrics_by_condition, automated, "hour_of_shift")
    )


def compute_metrics_since_transfer(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute metrics by full weeks elapsed since the agent's last team transfer (null if there was none yet).

    `periods` is the output of `build_team_periods`. A transfer sorts before interactions with the same timestamp.
    """
    transfers = periods.filter("period_no > 1").selectExpr(
        "agent_id",
        "valid_from AS at",
        "false AS is_contact",
        "string(period_no) AS row_id",
    )
    contacts = facts.dropna(subset="start_time").selectExpr(
        "agent_id",
        "start_time AS at",
        "true AS is_contact",
        "interaction_id AS row_id",
        "duration_seconds",
        "resolved",
    )
    events = contacts.unionByName(transfers, allowMissingColumns=True)
    weeks_since_transfer = F.expr(
        f"(unix_micros(at) - unix_micros(transferred)) div {utc.WEEK * utc.MICROS}"
    )
    return (
        Timeline.of(events, ["agent_id"], ["at", "is_contact", "row_id"])
        .with_filled("transferred", F.when(~F.col("is_contact"), F.col("at")))
        .rows.filter("is_contact")
        .groupBy(weeks_since_transfer.cast("int").alias("weeks_since_transfer"))
        .agg(*measures.aggregate_facts())
        .select("weeks_since_transfer", *measures.summary_metrics())
    )


def _compute_metrics_by_condition(
    totals: DataFrame, automated: Column, condition: str
) -> DataFrame:
    condition_totals = (
        totals.filter("num_interactions > 0")
        .groupBy(automated, condition)
        .agg(*measures.sum_totals())
    )
    return condition_totals.select("automated", condition, *measures.summary_metrics())


def multitasking_performance(
    spark: SparkSession,
    data_dir: str,
    automated_agents: Collection[str] = AUTOMATED_AGENTS,
) -> DataFrame:
    """Report resolution rate and duration by the number of other open contacts, to inform chat concurrency limits."""
    return compute_metrics_by_concurrency(
        Dataset(spark, data_dir).facts(), automated_agents
    )


def shift_hour_performance(
    spark: SparkSession,
    data_dir: str,
    automated_agents: Collection[str] = AUTOMATED_AGENTS,
) -> DataFrame:
    """Report resolution rate and duration by shift hour, to detect fatigue on long shifts."""
    return compute_metrics_by_shift_hour(
        Dataset(spark, data_dir).facts(), automated_agents
    )


def transfer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolution rate and duration by weeks since a team transfer, to measure the cost of reassigning agents."""
    dataset = Dataset(spark, data_dir)
    return compute_metrics_since_transfer(
        dataset.facts(), build_team_periods(dataset.agents(), dataset.agent_updates())
    )
