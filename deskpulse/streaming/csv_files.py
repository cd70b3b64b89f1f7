"""Stream CSV interaction exports into a typed table or directly into the agent dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.folders import needs_surrogate, to_surrogate
from deskpulse.functions.labels import has_mandatory_ids
from deskpulse.functions.measures import dashboard_metrics, with_measures
from deskpulse.jobs.ingest import ingest, restore_exports
from deskpulse.operators.cleaning import (
    clean_agents,
    version_sort_key,
    with_mandatory_ids,
)
from deskpulse.operators.enrichment import select_agent_teams
from deskpulse.operators.totals import agent_totals
from deskpulse.schemas import INTERACTIONS, STRING, build_schema
from deskpulse.sources.appended import AppendTable
from deskpulse.sources.exports import read_csv_stream
from deskpulse.sources.replay import land_csv_files, split_rows_into_loads
from deskpulse.sources.workspace import materialize, new_scratch_path
from deskpulse.streaming.counting import FactChanges, DeduplicatingJob
from deskpulse.streaming.live import REPLAY_LOADS, LiveJob, replay


class CsvLoader(LiveJob):
    """Appends each CSV file to a table exactly once. Rows are typed but not cleaned, and include the source file name."""

    name = "loaded_interactions"
    only_appends = True

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/interactions",
            build_schema(INTERACTIONS, file_name=STRING),
        )

    def stream(self, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        return read_csv_stream(
            self.spark, landing_dir, INTERACTIONS, max_files_per_trigger
        )

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class CsvDashboard(DeduplicatingJob):
    """Streaming version of the batch agent dashboard. After each micro-batch it matches a batch run on the files so far.

    Exports have no ingestion timestamp, so deduplication keeps the same version as batch cleaning.
    If that version arrives after another one, the earlier arrival is retracted.
    """

    name = "csv_agent_dashboard"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        agents: DataFrame,
        name: str | None = None,
    ):
        super().__init__(spark, folder, name)
        self.teams = materialize(select_agent_teams(agents), "teams")
        self.totals = self._totals("dashboard", build_schema(agent_id=STRING))

    def versions(
        self, landing_dir: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        valid_df = with_mandatory_ids(
            read_csv_stream(
                self.spark, landing_dir, INTERACTIONS, max_files_per_trigger
            )
        )
        return with_measures(valid_df).select(
            "interaction_id",
            version_sort_key().alias("order"),
            "agent_id",
            "duration_seconds",
            "resolved",
        )

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        self.totals.add(batch_id, agent_totals(changes.signed(), weight="weight"))

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .join(self.teams, "agent_id", "left")
            .select("agent_id", "team", *dashboard_metrics())
        )


def summarize_loaded_files(loaded_df: DataFrame) -> DataFrame:
    """Return the row counts and `start_time` range for each loaded file."""
    return loaded_df.groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(has_mandatory_ids()).alias("rows_with_ids"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived interaction files through the CSV loader and return a per-file summary."""
    dataset = Dataset(spark, data_dir)
    loaded_df = _replay_archive(
        CsvLoader(spark, new_scratch_path(spark, "live-csv")), dataset
    )
    return _with_archived_names(
        summarize_loaded_files(loaded_df), dataset.csv_lines("interactions")
    )


def stream_csv_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived interaction files through the streaming version of the batch job and return its dashboard."""
    dataset = Dataset(spark, data_dir)
    agents = clean_agents(ingest(spark, restore_exports(dataset, ["agents"]), "agents"))
    return _replay_archive(
        CsvDashboard(spark, new_scratch_path(spark, "live-csv-dashboard"), agents),
        dataset,
    )


def _replay_archive(job: LiveJob, dataset: Dataset) -> DataFrame:
    return replay(
        job,
        split_rows_into_loads(
            dataset.csv_lines("interactions"), "file_name", REPLAY_LOADS
        ),
        land_csv_files,
    )


def _with_archived_names(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Restore the original names of files that had to be written under a surrogate name."""
    file_name = F.col("file_name")
    name_lookup_df = (
        lines_df.filter(needs_surrogate(file_name))
        .select(to_surrogate(file_name), file_name)
        .toDF("file_name", "archived")
        .distinct()
    )
    return (
        files_df.join(name_lookup_df, "file_name", "left")
        .withColumn("file_name", F.nvl("archived", file_name))
        .drop("archived")
    )
