"""Upsert late and corrected records into the interaction store and incrementally refresh its aggregates."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.functions.changes import change_type
from deskpulse.operators.cleaning import get_latest_deliveries
from deskpulse.operators.totals import agent_totals
from deskpulse.schemas import ARRIVAL, DATE, INTERACTIONS, STRING, build_schema
from deskpulse.sources.bucketed import BucketedLoads
from deskpulse.sources.replay import split_feed_into_loads
from deskpulse.sources.running_totals import DailyTotals, RunningTotals
from deskpulse.sources.workspace import new_scratch_path

_STORED_SCHEMA = build_schema(INTERACTIONS, ARRIVAL)


class InteractionStore:
    """Versioned merge-on-read table of cleaned interactions, stored under `folder`.

    The table is bucketed by `interaction_id`. Each merge appends a load without reading or rewriting existing data.
    Reads select the latest record for each interaction by arrival order, which bucketing allows without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = BucketedLoads(
            spark, f"{folder}/interactions", _STORED_SCHEMA, "interaction_id"
        )

    def create(self, interactions: DataFrame) -> None:
        """Write the cleaned interactions as version 0, unless that version already exists."""
        self.table.add(0, interactions.select(INTERACTIONS.names))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the latest delivery for each interaction. Out-of-order and replayed loads are safe."""
        if self.table.latest() < 0:
            raise FileNotFoundError(f"No interactions are stored in {self.folder} yet")
        self.table.add(
            self.table.latest() + 1,
            get_latest_deliveries(deliveries).select(_STORED_SCHEMA.names),
        )

    def read(self) -> DataFrame:
        """Return the current record for each interaction, with its `change_type` relative to version 0."""
        original = _nest_rows(self.table.read(0, 0), "original")
        updates = self.table.as_smaller_side(
            _nest_rows(get_latest_deliveries(self.table.read(1)), "delivered")
        )
        return (
            original.join(updates, "interaction_id", "full")
            .withColumn("row", F.coalesce("delivered", "original"))
            .select(
                "interaction_id",
                "row.*",
                change_type(F.col("original"), F.col("row")).alias("change_type"),
            )
        )

    def signed_facts(self, version: int) -> DataFrame:
        """Return the changelog for `version`: facts with `weight` 1 for new rows and -1 for the rows they replace."""
        load = self.table.read(version, version)
        if version == 0:
            return measures.with_measures(load).withColumn("weight", F.lit(1))
        incoming_ids = self.table.as_smaller_side(load.select("interaction_id"))
        previous = get_latest_deliveries(
            self.table.read(0, version - 1).join(incoming_ids, "interaction_id", "semi")
        )
        return (
            _nest_facts(load, "new", 1)
            .join(_nest_facts(previous, "old", -1), "interaction_id", "left")
            .filter("old IS NULL OR old.arrival < new.arrival")
            .select(F.inline(F.array_compact(F.array("new", "old"))))
        )


def _nest_rows(interactions: DataFrame, struct_name: str) -> DataFrame:
    return interactions.select(
        "interaction_id", F.struct(*INTERACTIONS.names[1:]).alias(struct_name)
    )


def _nest_facts(interactions: DataFrame, struct_name: str, weight: int) -> DataFrame:
    arrival = F.struct(*ARRIVAL.names).alias("arrival")
    fact = F.struct(
        arrival,
        "agent_id",
        "start_time",
        "duration_seconds",
        "resolved",
        F.lit(weight).alias("weight"),
    )
    return measures.with_measures(interactions).select(
        "interaction_id", fact.alias(struct_name)
    )


def catch_up(
    totals: RunningTotals | DailyTotals,
    store: InteractionStore,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply all pending `store` versions to `totals`, including any left unapplied by an interrupted run."""
    for version in range(totals.table.latest() + 1, store.table.latest() + 1):
        totals.add(version, aggregate(store.signed_facts(version)))


def refresh_dashboard(store: InteractionStore) -> DataFrame:
    """Incrementally refresh and return the agent dashboard in the store's directory."""
    totals = RunningTotals(
        store.spark, f"{store.folder}/agent_dashboard", build_schema(agent_id=STRING)
    )
    catch_up(totals, store, partial(agent_totals, weight="weight"))
    return totals.read().select("agent_id", *measures.dashboard_metrics())


def refresh_daily_totals(store: InteractionStore) -> DailyTotals:
    """Incrementally refresh the totals per UTC day, rewriting only the affected days."""

    def aggregate_by_day(facts: DataFrame) -> DataFrame:
        grouped = facts.dropna(subset="start_time").groupBy(
            utc.to_utc_date("start_time").alias("start_date")
        )
        return grouped.agg(*measures.aggregate_facts("weight"))

    totals = DailyTotals(
        store.spark,
        f"{store.folder}/days",
        build_schema(start_date=DATE),
        F.unix_date("start_date"),
    )
    catch_up(totals, store, aggregate_by_day)
    return totals


def find_restated_days(totals: DailyTotals, since_version: int) -> DataFrame:
    """Return the days whose current counts differ from those at `since_version`."""

    def select_counts(snapshot: DataFrame, suffix: str) -> DataFrame:
        counts = snapshot.select(
            "start_date", "num_interactions", "resolved_interactions"
        )
        return counts.toDF("start_date", f"num_{suffix}", f"resolved_{suffix}")

    return (
        select_counts(totals.read(since_version), "before")
        .join(select_counts(totals.read(), "after"), "start_date", "full")
        .fillna(0)
        .filter("num_before != num_after OR resolved_before != resolved_after")
        .select(
            "start_date", "num_before", "num_after", "resolved_before", "resolved_after"
        )
    )


def upsert_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned interactions, upsert the feed and return the merged table."""
    dataset = Dataset(spark, data_dir)
    store = _open_store(dataset, output_dir)
    store.merge(dataset.feed())
    return store.read()


def refresh_agent_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_loads: int = 2,
) -> DataFrame:
    """Write the agent dashboard, refresh it after each incremental load of the feed, and return it."""
    dataset = Dataset(spark, data_dir)
    store = _open_store(dataset, output_dir)
    dashboard = refresh_dashboard(store)
    for load in split_feed_into_loads(dataset.feed(), num_loads):
        store.merge(load)
        dashboard = refresh_dashboard(store)
    return dashboard


def restate_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily totals, apply the feed's changes and return the restated days."""
    dataset = Dataset(spark, data_dir)
    store = _open_store(dataset, output_dir)
    refresh_daily_totals(store)
    store.merge(dataset.feed())
    return find_restated_days(refresh_daily_totals(store), since_version=0)


def _open_store(dataset: Dataset, output_dir: str | None) -> InteractionStore:
    store = InteractionStore(
        dataset.spark, output_dir or new_scratch_path(dataset.spark, "corrections")
    )
    store.create(dataset.interactions())
    return store
