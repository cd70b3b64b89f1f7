"""Streaming jobs that deduplicate interactions, counting each exactly once no matter how many versions arrive.

A streaming aggregation tracks the selected version of each interaction. Its state is small and fixed-size per
interaction: that version's sort key and its journal partition. There is no watermark, because a duplicate may arrive
months later. Duplicates are partially aggregated before the shuffle, so retry storms are harmless.

Selected versions are stored in a journal, partitioned by the minute in which the interaction was first seen (the `shelf`
column). When a version is superseded, only its partition is read to retract it, and rewritten without it. Retries and
other discarded versions touch no partition. Processing time only assigns partitions and never orders versions, so the
clock may jump in either direction. Results do not depend on how the input files are split or ordered.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import call
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import utc
from deskpulse.functions.measures import with_measures
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.operators.cleaning import with_mandatory_ids
from deskpulse.schemas import ARRIVAL, FEED, INTERACTIONS, LONG, STRING, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.split import PartitionedTable
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics
from deskpulse.streaming.live import LiveJob

# A micro-batch that is retried after a restart needs the previous version of the journal.
_RETAINED_JOURNALS = 2


@dataclass(frozen=True)
class FactChanges:
    """The facts added and retracted by a micro-batch. `withdrawn` is None if no retractions are possible."""

    added: DataFrame
    withdrawn: DataFrame | None

    def signed(self) -> DataFrame:
        """Union the added and retracted facts, with a `weight` of 1 and -1 respectively."""
        added_df = self.added.withColumn("weight", F.lit(1))
        return (
            added_df
            if self.withdrawn is None
            else added_df.unionByName(self.withdrawn.withColumn("weight", F.lit(-1)))
        )


class DeduplicatingJob(LiveJob):
    """A streaming job that keeps the first or last version of each interaction, as configured by `counts`."""

    counts: Literal["first", "last"] = "first"
    journal: PartitionedTable | None = None

    @abstractmethod
    def versions(
        self, landing_dir: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        """Return a stream of `interaction_id`, the version sort key `order`, and the remaining fact columns."""

    @abstractmethod
    def apply(self, changes: FactChanges, batch_id: int) -> None:
        """Write the changes from micro-batch `batch_id`. The last batch may be replayed after a restart."""

    def open_shelf(self) -> Column:
        """Return the current journal partition, as minutes since the epoch.

        In a stream this uses the micro-batch timestamp, which is the same for all rows and stable across retries.
        """
        return F.floor(F.unix_seconds(F.current_timestamp()) / utc.MINUTE)

    def stream(self, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        """Union incoming versions with each interaction's updated `state`, which keeps facts out of the state store."""
        versions_df = self.versions(landing_dir, max_files_per_trigger)
        state = F.struct(
            self._pick("order").alias("order"),
            F.min("shelf").alias("shelf"),
            F.max("shelf").alias("highest_shelf"),
            F.count("*").alias("n_versions"),
        )
        state_df = (
            versions_df.withColumn("shelf", self.open_shelf())
            .groupBy("interaction_id")
            .agg(state.alias("state"))
        )
        facts_df = versions_df.select(
            "interaction_id", F.struct(*versions_df.columns[1:]).alias("fact")
        )
        if self.journal is None:
            journal_schema = build_schema(
                interaction_id=STRING, fact=facts_df.schema["fact"].dataType, shelf=LONG
            )
            self.journal = PartitionedTable(
                self.spark,
                f"{self.folder}/journal",
                journal_schema,
                "shelf",
                _RETAINED_JOURNALS,
            )
        self.journal.take_over()
        return facts_df.unionByName(state_df, allowMissingColumns=True).withColumn(
            "open_shelf", self.open_shelf()
        )

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        is_selected = F.col("fact.order") == F.col("state.order")
        # An entry belongs in the lowest partition seen for its interaction, so it may move if the clock is set back.
        needs_move = (F.col("state.shelf") == F.col("open_shelf")) & (
            F.col("state.highest_shelf") > F.col("open_shelf")
        )
        updates_df, metrics = write_with_metrics(
            batch_df.groupBy("interaction_id", "open_shelf")
            .agg(
                self._pick("fact").alias("fact"),
                F.count("fact").alias("n"),
                F.max("state").alias("state"),
            )
            .filter(is_selected | needs_move)
            .select(
                "interaction_id",
                F.when(is_selected, F.col("fact")).alias("fact"),
                "state.shelf",
                (F.col("state.n_versions") > F.col("n")).alias("is_filed"),
                F.when(needs_move, F.struct("state.highest_shelf", "open_shelf")).alias(
                    "lost_between"
                ),
            ),
            new_scratch_path(self.spark, "news"),
            shelves=F.collect_set("shelf"),
            any_filed=F.bool_or("is_filed"),
            lost_between=F.max("lost_between"),
        )
        if not metrics["shelves"]:
            return
        partitions, (upper_bound, lower_bound) = set(metrics["shelves"]), metrics[
            "lost_between"
        ] or (0, 1)
        partitions.update(
            value
            for value in map(int, self.journal.parts(batch_id - 1))
            if lower_bound <= value <= upper_bound
        )
        existing_df = self.journal.read(partitions, batch_id - 1)
        updates_df = updates_df.select(self.journal.schema.names)

        merged_df = existing_df.unionByName(updates_df)
        changes = FactChanges(_extract_facts(updates_df), None)
        if metrics["any_filed"]:
            merged_df = (
                merged_df.groupBy("interaction_id")
                .agg(self._pick("fact"), F.min("shelf"))
                .toDF(*updates_df.columns)
            )
            changes = _compute_changes(existing_df, updates_df.dropna(subset="fact"))
        write_journal = partial(
            self.journal.replace,
            batch_id,
            merged_df,
            partitions,
            rebalance=len(partitions) > 1,
        )
        run_concurrently(
            self.spark, [write_journal, partial(self.apply, changes, batch_id)], call
        )

    def _pick(self, column: str) -> Column:
        return F.min(column) if self.counts == "first" else F.max(column)


class FeedJob(DeduplicatingJob):
    """A job that deduplicates the feed, keeping the first or last delivery of each interaction.

    Facts contain the interaction ID, the arrival columns and the columns listed in `needs`. Nothing else is shuffled
    or journaled, so a job that only counts outcomes avoids the cost of the long notes.
    """

    needs: Sequence[str] = (*INTERACTIONS.names[1:], "duration_seconds", "resolved")

    def deliveries(
        self, landing_dir: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        return read_folder_stream(self.spark, landing_dir, FEED, max_files_per_trigger)

    def versions(
        self, landing_dir: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        valid_df = with_mandatory_ids(
            self.deliveries(landing_dir, max_files_per_trigger)
        )
        arrival_columns = ARRIVAL.names
        return with_measures(valid_df).select(
            "interaction_id",
            F.struct(*arrival_columns).alias("order"),
            *arrival_columns,
            *self.needs,
        )


def _compute_changes(existing_df: DataFrame, updates_df: DataFrame) -> FactChanges:
    """Compute the facts to add and retract. An update already in the journal is a duplicate and changes nothing."""
    old_df = existing_df.alias("old")
    new_df = updates_df.alias("new")
    same_id = F.expr("old.interaction_id = new.interaction_id")
    same_version = F.expr("old.fact.order = new.fact.order")
    added_df = new_df.join(old_df, same_id & same_version, "anti")
    retracted_df = old_df.join(new_df, same_id & ~same_version, "semi")
    return FactChanges(_extract_facts(added_df), _extract_facts(retracted_df))


def _extract_facts(entries_df: DataFrame) -> DataFrame:
    return entries_df.select("interaction_id", "fact.*").drop("order")
