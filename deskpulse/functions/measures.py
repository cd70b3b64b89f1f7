"""Shared definitions of duration, resolution and the dashboard metrics.

Metrics are derived from four integer totals. Integer sums are commutative and associative,
so batch reports, incremental refreshes and streaming jobs produce identical results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.schemas import DOUBLE, LONG, build_schema

# Resolution labels. Only an exact match on RESOLVED counts as resolved.
RESOLVED = "Resolved"
NOT_RESOLVED = "Not Resolved"

TOTALS = build_schema(
    num_interactions=LONG,
    resolved_interactions=LONG,
    timed_interactions=LONG,
    total_seconds=LONG,
)
DASHBOARD_METRICS = build_schema(
    num_interactions=LONG,
    avg_interaction_duration=DOUBLE,
    resolved_interactions=LONG,
    total_interactions=LONG,
    resolution_rate=DOUBLE,
)


def duration_seconds() -> Column:
    """Return end minus start, each floored to whole seconds. Null if either is null; may be negative."""
    return F.unix_seconds("end_time") - F.unix_seconds("start_time")


def to_minutes(seconds: Column) -> Column:
    return seconds / 60


def is_resolved() -> Column:
    return F.col("resolution").eqNullSafe(RESOLVED)


def resolution_status(resolved: Column) -> Column:
    return F.when(resolved, RESOLVED).otherwise(NOT_RESOLVED)


def with_measures(interactions: DataFrame) -> DataFrame:
    """Add the `duration_seconds` and `resolved` fact columns used by reports."""
    return interactions.withColumns(
        {"duration_seconds": duration_seconds(), "resolved": is_resolved()}
    )


def aggregate_facts(weight: str | None = None) -> list[Column]:
    """Return expressions that aggregate facts into totals. A value of -1 in the `weight` column retracts a fact."""
    row_weight = F.col(weight) if weight else F.lit(1)
    seconds = F.col("duration_seconds")
    return [
        F.sum(row_weight).alias("num_interactions"),
        F.sum(row_weight * F.col("resolved").cast("int")).alias(
            "resolved_interactions"
        ),
        F.sum(row_weight * seconds.isNotNull().cast("int")).alias("timed_interactions"),
        F.sum(row_weight * F.zeroifnull(seconds)).alias("total_seconds"),
    ]


def sum_totals() -> list[Column]:
    """Return expressions that roll up totals to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTALS.names]


def resolution_rate() -> Column:
    return F.try_divide("resolved_interactions", "num_interactions").alias(
        "resolution_rate"
    )


def average_duration() -> Column:
    """Return the mean of the non-null durations in minutes, or null if there are none."""
    return to_minutes(F.try_divide("total_seconds", "timed_interactions")).alias(
        "avg_interaction_duration"
    )


def dashboard_metrics() -> list[Column]:
    """Return the metric columns shared by all dashboards, derived from totals."""
    return [
        F.col("num_interactions"),
        average_duration(),
        F.col("resolved_interactions"),
        F.col("num_interactions").alias("total_interactions"),
        resolution_rate(),
    ]


def summary_metrics() -> list[Column]:
    """Return the metric columns for trend and breakdown reports, derived from totals."""
    return [F.col("num_interactions"), resolution_rate(), average_duration()]
