"""End-to-end batch pipeline that builds the curated tables and agent dashboard from three CSV exports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deskpulse.dataset import Dataset
from deskpulse.functions import measures
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.jobs.ingest import ingest, restore_exports
from deskpulse.operators.cleaning import (
    clean_agents,
    clean_interactions,
    clean_supervisors,
)
from deskpulse.operators.enrichment import enrich
from deskpulse.schemas import ENRICHED_INTERACTIONS, EXPORTS
from deskpulse.sources.by_team import read_by_team, write_by_team
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import PARQUET
from deskpulse.sources.workspace import cached

logger = logging.getLogger(__name__)


def run_batch(
    spark: SparkSession,
    base_dir: str,
    header: bool = False,
    table_format: str = PARQUET,
    exports_dir: str | None = None,
    least_complete_pct: float = 0,
) -> DataFrame:
    """Ingest, clean, enrich and aggregate the exports in `base_dir` or `exports_dir`; return the stored dashboard.

    The job is idempotent: all outputs are rebuilt and the CSV files are never modified, so a
    failed run can simply be retried. See `StorageLayout` for the input and output paths.

    If fewer than `least_complete_pct` percent of an export's rows have all mandatory IDs, the job
    fails before writing any curated table or the dashboard.
    """
    layout = StorageLayout(base_dir, exports_dir)
    raw_tables = run_concurrently(
        spark,
        EXPORTS,
        lambda export: ingest(
            spark, layout, export, header, table_format, least_complete_pct
        ),
    )
    logger.info("Stored typed copies of the exports in %s", layout.base)

    with (
        cached(clean_agents(raw_tables["agents"])) as agents,
        cached(clean_supervisors(raw_tables["supervisors"])) as supervisors,
    ):
        curated = {
            layout.enriched_interactions: enrich(
                clean_interactions(raw_tables["interactions"]), agents, supervisors
            ),
            layout.clean_agents: agents,
            layout.clean_supervisors: supervisors,
        }
        run_concurrently(
            spark,
            curated,
            lambda path: write_by_team(curated[path], path, table_format),
        )
    logger.info("Stored %s", ", ".join(curated))

    enriched = read_by_team(
        spark, layout.enriched_interactions, ENRICHED_INTERACTIONS, table_format
    )
    dashboard = build_dashboard_from_enriched(enriched)
    path = layout.report("agent_dashboard")
    write_by_team(dashboard, path, table_format)
    logger.info("Stored %s", path)
    return read_by_team(spark, path, dashboard.schema, table_format)


def build_dashboard_from_enriched(enriched: DataFrame) -> DataFrame:
    """Build the agent dashboard, including teams, from the enriched table to avoid cleaning interactions twice.

    The supervisor join fans out each interaction to one row per team supervisor. Aggregating by
    supervisor therefore yields identical totals, which are then deduplicated.
    """
    return (
        measures.with_measures(enriched)
        .groupBy("agent_id", "team", "supervisor_id")
        .agg(*measures.aggregate_facts())
        .drop("supervisor_id")
        .distinct()
        .select("agent_id", "team", *measures.dashboard_metrics())
    )


def csv_to_dashboard_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the three archived exports to CSV files and run the batch job on them."""
    layout = restore_exports(Dataset(spark, data_dir), EXPORTS, output_dir)
    return run_batch(spark, layout.base, exports_dir=layout.exports)
