"""Journey reports. A journey is one customer's contacts about one issue type, ordered by start time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.timeline import SkewAwareTimeline, Timeline
from deskpulse.operators.totals import sum_by_team
from deskpulse.sources.workspace import materialize

JOURNEY_KEY = ["customer_id", "issue_type"]
CONTACT_ORDER = ["start_time", "interaction_id"]

# A contact that starts at most this long after the previous one belongs to the same case.
FOLLOW_UP_SECONDS = utc.WEEK


def build_journey_timeline(facts: DataFrame) -> Timeline | SkewAwareTimeline:
    """Build a timeline of all contacts with a non-null customer, issue type and start time."""
    return Timeline.of(
        facts.dropna(subset=[*JOURNEY_KEY, "start_time"]), JOURNEY_KEY, CONTACT_ORDER
    )


def group_into_cases(
    facts: DataFrame, follow_up_seconds: int = FOLLOW_UP_SECONDS
) -> DataFrame:
    """Sessionize contacts into one row per case, with the first contact's id and the last contact's resolution status."""
    is_follow_up = utc.is_within_seconds(
        "previous_start", "start_time", follow_up_seconds
    )
    case_aggs = (
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count("*").alias("num_interactions"),
        F.count_distinct("agent_id").alias("num_agents"),
        F.max_by("resolved", "position").alias("resolved"),
    )
    return (
        build_journey_timeline(
            facts.select(*JOURNEY_KEY, *CONTACT_ORDER, "agent_id", "resolved")
        )
        .with_previous("previous_start", "start_time")
        .with_position("position")
        .with_filled("case_id", F.when(~is_follow_up, F.col("interaction_id")))
        .per_key(
            lambda contacts: contacts.groupBy("case_id", *JOURNEY_KEY).agg(*case_aggs)
        )
    )


def compute_first_contact_resolution(
    facts: DataFrame, agents: DataFrame, follow_up_seconds: int = FOLLOW_UP_SECONDS
) -> DataFrame:
    """Compute each team's count and share of cases that were marked resolved on first contact and had no follow-up."""
    contacts = (
        build_journey_timeline(facts)
        .with_previous("previous_start", "start_time")
        .with_next("next_start", "start_time")
        .rows
    )
    has_follow_up = utc.is_within_seconds("start_time", "next_start", follow_up_seconds)
    per_agent = (
        contacts.filter(
            ~utc.is_within_seconds("previous_start", "start_time", follow_up_seconds)
        )
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("first_contacts"),
            F.count_if("resolved").alias("marked_resolved"),
            F.count_if(F.col("resolved") & ~has_follow_up).alias("stayed_resolved"),
        )
    )
    rate = F.col("stayed_resolved") / F.col("first_contacts")
    return sum_by_team(per_agent, agents).withColumn("first_contact_rate", rate)


def open_journeys(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Return journeys that end in unresolved contacts, with those contacts' count, earliest start and latest agent."""
    last_contact = F.max(F.struct(*CONTACT_ORDER, "agent_id"))
    backlog = (
        build_journey_timeline(facts)
        .with_filled("resolved_since", F.when(F.col("resolved"), True), backward=True)
        .rows.filter(F.col("resolved_since").isNull())
        .groupBy(JOURNEY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.min("start_time").alias("waiting_since"),
            last_contact["interaction_id"].alias("last_interaction_id"),
            last_contact["agent_id"].alias("agent_id"),
        )
    )
    return with_team(
        materialize(backlog, "backlog"), agents, row_id=["last_interaction_id"]
    )


def customer_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer cases with their contact and agent counts."""
    return group_into_cases(Dataset(spark, data_dir).facts())


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's share of first contacts that were resolved with no follow-up within a week."""
    dataset = Dataset(spark, data_dir)
    return compute_first_contact_resolution(dataset.facts(), dataset.agents())


def unresolved_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers who need a follow-up because their latest contact about an issue is unresolved."""
    dataset = Dataset(spark, data_dir)
    return open_journeys(dataset.facts(), dataset.agents())
