"""The agent dashboard and its drill-down views for supervisors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.totals import agent_totals


def agent_metrics(facts: DataFrame) -> DataFrame:
    """Compute interaction count, mean duration and resolution rate for each agent with at least one interaction.

    The roster is not joined, so agents missing from it are included and multiple supervisors cause no double counting.
    """
    return agent_totals(facts).select("agent_id", *measures.dashboard_metrics())


def latest_per_agent(facts: DataFrame, per_agent: int = 20) -> DataFrame:
    """Return each agent's latest interactions, ranked by `recency`. Spark also applies the limit before the shuffle."""
    recency_window = Window.partitionBy("agent_id").orderBy(
        F.desc_nulls_last("start_time"), "interaction_id"
    )
    return facts.select(
        "agent_id",
        F.row_number().over(recency_window).alias("recency"),
        "interaction_id",
        "customer_id",
        "start_time",
        "issue_type",
        measures.to_minutes(F.col("duration_seconds")).alias("interaction_duration"),
        measures.resolution_status(F.col("resolved")).alias("resolution_status"),
    ).filter(F.col("recency") <= per_agent)


def build_weekly_scorecard(facts: DataFrame) -> DataFrame:
    """Compute metrics per agent and UTC week, with a week-over-week comparison.

    If the previous week has no data, the comparison does not fall back to an earlier week.
    """
    weekly_metrics = (
        facts.dropna(subset="start_time")
        .groupBy("agent_id", utc.truncate_to_week("start_time").alias("week_start"))
        .agg(*measures.aggregate_facts())
        .select("agent_id", "week_start", *measures.summary_metrics())
    )
    previous_week_window = (
        Window.partitionBy("agent_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_metrics.withColumns(
        {
            "previous_interactions": F.zeroifnull(
                F.max("num_interactions").over(previous_week_window)
            ),
            "rate_change": F.col("resolution_rate")
            - F.max("resolution_rate").over(previous_week_window),
        }
    )


def sample_monthly_interactions(
    facts: DataFrame, sample_size: int = 5, seed: int = 42
) -> DataFrame:
    """Sample interactions uniformly per agent and UTC month, and add each group's `population` size.

    Interactions are ordered by a seeded hash of their id, so the sample is deterministic for a given seed.
    """
    group_cols = ["agent_id", "month_start"]
    with_month = facts.dropna(subset="start_time").withColumn(
        "month_start", utc.truncate_to_month("start_time")
    )
    sample_window = Window.partitionBy(group_cols).orderBy(
        F.xxhash64(F.lit(seed), "interaction_id"), "interaction_id"
    )
    ranked_df = with_month.select(
        *group_cols, F.row_number().over(sample_window).alias("draw"), "interaction_id"
    )
    population_sizes = with_month.groupBy(group_cols).agg(
        F.count("*").alias("population")
    )
    return ranked_df.filter(F.col("draw") <= sample_size).join(
        population_sizes, group_cols
    )


def agent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interaction count, mean duration and resolution rate per agent."""
    return agent_metrics(Dataset(spark, data_dir).facts())


def agent_recent_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 latest interactions for each agent."""
    return latest_per_agent(Dataset(spark, data_dir).facts())


def agent_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's weekly metrics and week-over-week change."""
    return build_weekly_scorecard(Dataset(spark, data_dir).facts())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random interactions per agent and month for supervisor review."""
    return sample_monthly_interactions(
        Dataset(spark, data_dir).facts(up_to="start_time")
    )
