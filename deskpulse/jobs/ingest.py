"""Ingest CSV exports into typed, compressed raw tables without cleaning or dropping malformed rows."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.labels import has_mandatory_ids
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.schemas import EXPORTS
from deskpulse.sources.exports import read_csv
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.replay import restore_csv
from deskpulse.sources.tables import PARQUET, write_table
from deskpulse.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)


class IncompleteExportError(ValueError):
    """Raised when too few rows have all mandatory IDs, e.g. because the export is empty or uses the wrong delimiter."""


def ingest(
    spark: SparkSession,
    layout: StorageLayout,
    export: str,
    header: bool = False,
    table_format: str = PARQUET,
    least_complete_pct: float = 0,
) -> DataFrame:
    """Overwrite an export's raw table with the contents of its CSV files, and return the table.

    Raises `IncompleteExportError` if fewer than `least_complete_pct` percent of the rows have all
    mandatory IDs. The table is still written so that data quality checks can diagnose the problem.
    """
    observation = Observation()
    parsed = read_csv(spark, layout.csv(export), EXPORTS[export], header)
    observed = parsed.observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(has_mandatory_ids(export)).alias("complete"),
    )
    raw_table = write_table(observed, layout.stored(export), table_format)
    row_count = observation.get["rows"]
    complete_count = observation.get["complete"]
    summary = f"{complete_count} of {row_count} rows in {layout.csv(export)} have all mandatory ids"
    if complete_count * 100 < least_complete_pct * max(row_count, 1):
        raise IncompleteExportError(f"Only {summary}")
    logger.info(summary)
    return raw_table


def restore_exports(
    dataset: Dataset, exports: Collection[str], output_dir: str | None = None
) -> StorageLayout:
    """Restore archived exports to scratch CSV files. Return a layout with those as input and `output_dir` as output."""
    spark = dataset.spark
    layout = StorageLayout(
        output_dir or new_scratch_path(spark, "ingest"),
        exports=new_scratch_path(spark, "exports"),
    )
    run_concurrently(
        spark,
        exports,
        lambda export: restore_csv(dataset.csv_lines(export), layout.csv(export)),
    )
    return layout


def ingest_interactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived interaction files and return the raw table."""
    return ingest(
        spark,
        restore_exports(Dataset(spark, data_dir), ["interactions"], output_dir),
        "interactions",
    )


def ingest_rosters_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived agent and supervisor files into separate tables, and return their union."""
    rosters = ["agents", "supervisors"]
    layout = restore_exports(Dataset(spark, data_dir), rosters, output_dir)

    def ingest_roster(export: str) -> DataFrame:
        roster = ingest(spark, layout, export)
        return roster.withColumnRenamed(roster.columns[0], "person_id").select(
            F.lit(export).alias("dataset"), "*"
        )

    agents, supervisors = run_concurrently(spark, rosters, ingest_roster).values()
    return agents.unionByName(supervisors)
