"""Streaming customer analytics: sessionization and repeat contacts after a resolution.

Both jobs partition their contacts and results by UTC day. Regardless of history length, a micro-batch reads and
overwrites only the partitions for its contacts' start days and the adjacent days.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.timeline import Timeline
from deskpulse.plans.customers.journeys import JOURNEY_KEY
from deskpulse.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from deskpulse.sources.split import PartitionedTable
from deskpulse.sources.workspace import new_scratch_path
from deskpulse.streaming.counting import FactChanges, FeedJob
from deskpulse.streaming.live import replay_feed

SESSION_GAP_SECONDS = 30 * utc.MINUTE

_SESSION_SCHEMA = build_schema(
    customer_id=STRING,
    session_start=TIMESTAMP,
    last_start=TIMESTAMP,
    num_interactions=LONG,
    resolved_interactions=LONG,
)
_CONTACT_SCHEMA = build_schema(
    interaction_id=STRING, customer_id=STRING, issue_type=STRING, start_time=TIMESTAMP
)


def apply_contact_changes(
    contacts: PartitionedTable,
    changes: FactChanges,
    batch_id: int,
    required_cols: Sequence[str],
) -> set[int]:
    """Merge the `changes` with non-null `required_cols` into the contacts table and return the changed days."""
    changes_df = (
        changes.signed()
        .dropna(subset=list(required_cols))
        .withColumn("day", utc.to_epoch_day("start_time"))
    )
    changed_days = set(changes_df.agg(F.collect_set("day")).first()[0])
    existing_df = contacts.read(changed_days, batch_id - 1)
    if changes.withdrawn is not None:
        existing_df = existing_df.join(changes.withdrawn, "interaction_id", "anti")
    contacts.replace(
        batch_id,
        existing_df.unionByName(
            changes_df.filter("weight = 1").select(existing_df.columns)
        ),
        changed_days,
    )
    return changed_days


def build_partial_sessions(contacts: DataFrame) -> DataFrame:
    """Pre-aggregate contacts into one partial session per customer and time bucket.

    Buckets are as long as the session gap, so a customer's contacts in one bucket always share a session.
    This bounds the rows per customer by the time range, regardless of the number of contacts.
    """
    time_bucket = utc.floor_to(F.unix_seconds("start_time"), SESSION_GAP_SECONDS)
    return contacts.groupBy("customer_id", "day", time_bucket).agg(
        F.min("start_time").alias("session_start"),
        F.max("start_time").alias("last_start"),
        F.count("*").alias("num_interactions"),
        F.count_if("resolved").alias("resolved_interactions"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Merge partial sessions that share `key_cols` and are within the session gap of each other."""
    window = Window.partitionBy(*key_cols).orderBy("session_start")
    new_session_start = F.when(
        ~utc.is_within_seconds("reached", "session_start", SESSION_GAP_SECONDS),
        F.col("session_start"),
    )
    return (
        partial_sessions.withColumn("reached", F.lag("last_start").over(window))
        .withColumn("session_start", F.max(new_session_start).over(window))
        .groupBy(*key_cols, "session_start")
        .agg(
            F.max("last_start").alias("last_start"),
            F.sum("num_interactions").alias("num_interactions"),
            F.sum("resolved_interactions").alias("resolved_interactions"),
        )
    )


class LiveSessions(FeedJob):
    """Sessionizes contacts per customer. Stored sessions are split at midnight and merged across it on read.

    Spark's session windows require a watermark, which would prevent a late contact from merging two sessions.
    """

    name = "customer_sessions"
    needs = ("customer_id", "start_time", "resolved")

    @cached_property
    def contacts(self) -> PartitionedTable:
        return self._days(
            "contacts",
            build_schema(
                interaction_id=STRING,
                customer_id=STRING,
                start_time=TIMESTAMP,
                resolved=BOOLEAN,
            ),
        )

    @cached_property
    def sessions(self) -> PartitionedTable:
        return self._days("sessions", _SESSION_SCHEMA)

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        changed_days = apply_contact_changes(
            self.contacts, changes, batch_id, ["customer_id", "start_time"]
        )
        partial_sessions = build_partial_sessions(self.contacts.read(changed_days))
        self.sessions.replace(
            batch_id,
            merge_partial_sessions(partial_sessions, ["customer_id", "day"]),
            changed_days,
        )

    def read(self) -> DataFrame:
        first_second_of_day, last_second_of_day = (
            F.pmod(F.unix_seconds(time_col), F.lit(utc.DAY))
            for time_col in ("session_start", "last_start")
        )
        near_midnight = (first_second_of_day <= SESSION_GAP_SECONDS) | (
            last_second_of_day >= utc.DAY - SESSION_GAP_SECONDS
        )
        sessions = self.sessions.read().drop("day")
        return sessions.filter(~near_midnight).unionByName(
            merge_partial_sessions(sessions.filter(near_midnight), ["customer_id"])
        )


def find_contacts_after_resolution(contacts: DataFrame) -> DataFrame:
    """Return contacts that start within a day after a resolved contact in the same journey.

    The `earlier` column holds the latest such resolved contact. Each resolved contact adds a marker row to the
    journey's timeline, sorted after all contacts with the same timestamp. Forward-filling the markers gives each
    contact the nearest preceding one without a self-join.
    """
    marker_flags = F.when(F.col("resolved"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    events_df = contacts.withColumn("is_marker", F.explode(marker_flags))
    marker = F.when(
        F.col("is_marker"), F.struct(*contacts.drop(*JOURNEY_KEY, "resolved").columns)
    )
    return (
        Timeline.of(
            events_df, JOURNEY_KEY, ["start_time", "is_marker", "interaction_id"]
        )
        .with_filled("earlier", marker)
        .rows.filter(
            ~F.col("is_marker")
            & utc.is_within_seconds("earlier.start_time", "start_time", utc.DAY)
        )
        .withColumns(
            {
                f"earlier_{name}": F.col("earlier")[name]
                for name in ("interaction_id", "agent_id")
            }
        )
    )


class LiveRepeatContacts(FeedJob):
    """Detects repeat contacts made within a day about an issue that was marked resolved.

    Contacts may arrive out of order. A contact can only affect its own journey on its start day and
    the next, so each micro-batch recomputes those days with a one-day lookback.
    """

    name = "repeat_contacts"
    needs = ("agent_id", "customer_id", "start_time", "issue_type", "resolved")

    @cached_property
    def contacts(self) -> PartitionedTable:
        return self._days(
            "contacts", build_schema(_CONTACT_SCHEMA, agent_id=STRING, resolved=BOOLEAN)
        )

    @cached_property
    def repeats(self) -> PartitionedTable:
        return self._days(
            "repeats",
            build_schema(
                _CONTACT_SCHEMA, earlier_interaction_id=STRING, earlier_agent_id=STRING
            ),
        )

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        changed_days = apply_contact_changes(
            self.contacts, changes, batch_id, [*JOURNEY_KEY, "start_time"]
        )
        affected_days = changed_days | {day + 1 for day in changed_days}
        contacts_df = self.contacts.read(
            affected_days | {day - 1 for day in changed_days}
        )
        self.repeats.replace(
            batch_id,
            find_contacts_after_resolution(contacts_df).filter(
                F.col("day").isin(list(affected_days))
            ),
            affected_days,
        )

    def read(self) -> DataFrame:
        return self.repeats.read().drop("day")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return each customer's sessions of contacts at most 30 minutes apart."""
    return replay_feed(
        LiveSessions(spark, new_scratch_path(spark, "live-sessions")),
        Dataset(spark, data_dir).feed(),
    )


def stream_repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the contacts made within a day of a resolution of the same issue."""
    return replay_feed(
        LiveRepeatContacts(spark, new_scratch_path(spark, "live-repeats")),
        Dataset(spark, data_dir).feed(),
    )
