"""Repeat contact reports: time to next contact, issue transitions and weekly cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.timeline import Timeline
from deskpulse.plans.customers.journeys import (
    CONTACT_ORDER,
    FOLLOW_UP_SECONDS,
    JOURNEY_KEY,
    build_journey_timeline,
)
from deskpulse.sources.workspace import materialize, materialize_for_broadcast


def compute_return_curve(facts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of UTC days until the customer's next contact about the same issue type.

    The result has one row per issue type, outcome and day on which any customer `returned`. A contact
    with no subsequent contact is right-censored: it stays `at_risk` only until the last day of the data,
    so that recent contacts don't bias the return rate downward.
    """
    group_cols = ["issue_type", "resolved"]
    days_to_next_contact = F.datediff(
        utc.to_utc_date("next_start"), utc.to_utc_date("start_time")
    )
    contact_counts = materialize(
        build_journey_timeline(facts)
        .with_next("next_start", "start_time")
        .rows.groupBy(
            *group_cols,
            utc.to_utc_date("start_time").alias("day"),
            days_to_next_contact.alias("days_apart")
        )
        .count(),
        "returns",
    )
    days_observed = F.datediff(contact_counts.agg(F.max("day")).scalar(), "day")
    returned_count = F.sum(F.when(F.isnotnull("days_apart"), F.col("count")))
    survival_window = Window.partitionBy(group_cols).orderBy("days_after")
    at_risk_window = Window.partitionBy(group_cols).orderBy(F.desc("days_after"))
    return (
        contact_counts.withColumn("days_after", F.coalesce("days_apart", days_observed))
        .groupBy(*group_cols, "days_after")
        .agg(F.sum("count").alias("leaving"), returned_count.alias("returned"))
        .select(
            *group_cols,
            "days_after",
            F.sum("leaving").over(at_risk_window).alias("at_risk"),
            "returned"
        )
        .dropna(subset="returned")
        .withColumn(
            "share_not_back",
            F.product(1 - F.col("returned") / F.col("at_risk")).over(survival_window),
        )
    )


def compute_issue_transitions(
    facts: DataFrame, follow_up_seconds: int = FOLLOW_UP_SECONDS
) -> DataFrame:
    """Count how often a customer's next contact is within `follow_up_seconds` and about a different issue type.

    Agents could address these issues proactively. The denominator of `share_of_issue` is all contacts
    about the first issue type.
    """
    is_transition = utc.is_within_seconds(
        "start_time", "next.start_time", follow_up_seconds
    ) & (F.col("next.issue_type") != F.col("issue_type"))
    pair_counts = materialize(
        Timeline.of(
            facts.dropna(subset=[*JOURNEY_KEY, "start_time"]),
            ["customer_id"],
            CONTACT_ORDER,
        )
        .with_next("next", F.struct("start_time", "issue_type"))
        .rows.groupBy(
            "issue_type",
            F.when(is_transition, F.col("next.issue_type")).alias("next_issue"),
        )
        .agg(F.count("*").alias("follow_ups")),
        "issue-pairs",
    )
    issue_totals = materialize_for_broadcast(
        pair_counts.groupBy("issue_type").agg(F.sum("follow_ups").alias("contacts")),
        "issue-contacts",
    )
    return join_dimension(
        pair_counts.dropna(),
        issue_totals,
        ["issue_type"],
        row_id=["issue_type", "next_issue"],
    ).select(
        *pair_counts.columns,
        (F.col("follow_ups") / F.col("contacts")).alias("share_of_issue")
    )


def build_weekly_cohorts(facts: DataFrame) -> DataFrame:
    """Group customers into cohorts by the UTC week of their first contact and count active customers per week."""
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_week").orderBy("weeks_since")
    )
    return (
        facts.dropna(subset=["customer_id", "start_time"])
        .groupBy("customer_id", utc.truncate_to_week("start_time").alias("week"))
        .count()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("customers"), F.sum("count").alias("num_interactions"))
        .withColumn("share_of_cohort", F.col("customers") / cohort_size)
    )


def repeat_contact_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to a repeat contact about the same issue type, after resolved and unresolved contacts."""
    return compute_return_curve(Dataset(spark, data_dir).facts())


def next_issue_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions from one issue type to another within a week."""
    return compute_issue_transitions(Dataset(spark, data_dir).facts(up_to="issue_type"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each week's new customers contact support again in later weeks."""
    return build_weekly_cohorts(Dataset(spark, data_dir).facts(up_to="start_time"))
