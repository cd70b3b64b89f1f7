"""Handling time distributions and outliers. Zero and negative durations are included, matching the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.measures import to_minutes
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.quantiles import compute_exact_percentiles, build_histogram
from deskpulse.sources.workspace import materialize, materialize_for_broadcast

# The relative rank error of each agent's approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_percentiles_by_issue(facts: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 duration per issue type, in minutes."""
    percentiles = {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}
    histogram = build_histogram(facts, ["issue_type"], "duration_seconds")
    timed_count = F.sum("frequency").alias("timed_interactions")
    return compute_exact_percentiles(
        histogram, ["issue_type"], "duration_seconds", percentiles, timed_count
    ).select(
        "issue_type",
        "timed_interactions",
        *(to_minutes(F.col(name)).alias(name) for name in percentiles),
    )


def find_duration_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return interactions whose duration exceeds Q3 + `iqr_multiplier` * IQR for their issue type."""
    durations = materialize(
        facts.select(
            "interaction_id", "agent_id", "issue_type", "duration_seconds"
        ).dropna(subset="duration_seconds"),
        "durations",
    )
    histogram = build_histogram(durations, ["issue_type"], "duration_seconds")
    quartiles = compute_exact_percentiles(
        histogram, ["issue_type"], "duration_seconds", {"q1": 25, "q3": 75}
    )
    upper_bound = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    thresholds = materialize_for_broadcast(
        quartiles.select("issue_type", upper_bound.alias("limit_seconds")),
        "duration-limits",
    )
    return join_dimension(durations, thresholds, ["issue_type"]).filter(
        F.col("duration_seconds") > F.col("limit_seconds")
    )


def estimate_quantiles_by_agent(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p95 duration per agent using mergeable quantile sketches."""
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p95_minutes": 0.95}
    estimates = F.percentile_approx(
        "duration_seconds", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.dropna(subset="duration_seconds")
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("timed_interactions"),
            *(
                to_minutes(estimates[index]).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact median and tail handling times per issue type."""
    return compute_percentiles_by_issue(
        Dataset(spark, data_dir).facts(up_to="issue_type")
    )


def long_interaction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interactions that are unusually long for their issue type."""
    return find_duration_outliers(Dataset(spark, data_dir).facts(up_to="issue_type"))


def approx_agent_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and tail handling times per agent."""
    return estimate_quantiles_by_agent(Dataset(spark, data_dir).facts(up_to="end_time"))
