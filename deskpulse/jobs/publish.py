"""Publish team reports as SQL queries on the curated tables, as files, or as a catalog table."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse import schemas
from deskpulse.dataset import Dataset
from deskpulse.functions.measures import RESOLVED
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.operators.enrichment import enrich
from deskpulse.plans.teams.performance import team_details, compute_team_metrics
from deskpulse.sources.by_team import read_by_team, write_by_team
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import (
    PARQUET,
    save_named_table,
    get_warehouse_path,
    write_table,
)
from deskpulse.sources.workspace import new_scratch_path

# Pre-aggregate by supervisor to avoid joining individual interactions.
SUPERVISOR_REPORT_SQL = """
WITH supervised AS (
    SELECT team, supervisor_id,
           count(*) AS handled,
           count_if(resolution_status = :resolved) AS resolved,
           count(interaction_duration) AS timed,
           sum(unix_seconds(end_time) - unix_seconds(start_time)) AS seconds
    FROM enriched_interactions
    GROUP BY team, supervisor_id
)
SELECT supervised.team,
       clean_supervisors.name AS supervisor_name,
       sum(handled) AS num_interactions,
       try_divide(sum(seconds), sum(timed)) / 60 AS avg_interaction_duration,
       sum(resolved) AS resolved_interactions,
       sum(handled) AS total_interactions,
       sum(resolved) / sum(handled) AS resolution_rate
FROM supervised JOIN clean_supervisors USING (supervisor_id)
GROUP BY supervised.team, clean_supervisors.name
ORDER BY resolution_rate DESC, team, supervisor_name
"""


def register_curated_views(
    spark: SparkSession, layout: StorageLayout, table_format: str = PARQUET
) -> None:
    """Make the stored tables available to SQL as `enriched_interactions` and `clean_supervisors`."""
    views = {
        "enriched_interactions": (
            layout.enriched_interactions,
            schemas.ENRICHED_INTERACTIONS,
        ),
        "clean_supervisors": (layout.clean_supervisors, schemas.SUPERVISORS),
    }
    for name, (path, schema) in views.items():
        read_by_team(spark, path, schema, table_format).createOrReplaceTempView(name)


def build_supervisor_report(
    spark: SparkSession, layout: StorageLayout, table_format: str = PARQUET
) -> DataFrame:
    """Query the curated tables for metrics per team and supervisor name, ordered by descending resolution rate."""
    register_curated_views(spark, layout, table_format)
    return spark.sql(SUPERVISOR_REPORT_SQL, {"resolved": RESOLVED})


def team_supervisor_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched interactions and clean supervisors, then run the supervisor report on them."""
    dataset = Dataset(spark, data_dir)
    layout = _resolve_layout(spark, output_dir)
    supervisors = dataset.supervisors()
    curated_tables = {
        layout.enriched_interactions: enrich(
            dataset.interactions(), dataset.agents(), supervisors
        ),
        layout.clean_supervisors: supervisors,
    }
    run_concurrently(
        spark, curated_tables, lambda path: write_by_team(curated_tables[path], path)
    )
    return build_supervisor_report(spark, layout)


def detailed_team_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the team metrics with each supervisor's details as Parquet, and return the stored report."""
    dataset = Dataset(spark, data_dir)
    report = team_details(dataset.facts(), dataset.agents(), dataset.supervisors())
    return write_table(
        report, _resolve_layout(spark, output_dir).report("team_details")
    )


def publish_team_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "team_performance",
) -> DataFrame:
    """Create or replace the team metrics table, and read it back from the catalog.

    Data files are written to the warehouse directory unless `output_dir` is given.
    """
    dataset = Dataset(spark, data_dir)
    path = (
        StorageLayout(output_dir).report("team_performance")
        if output_dir
        else get_warehouse_path(spark, table_name)
    )
    return save_named_table(
        compute_team_metrics(dataset.facts(), dataset.agents()), table_name, path
    )


def _resolve_layout(spark: SparkSession, output_dir: str | None) -> StorageLayout:
    return StorageLayout(output_dir or new_scratch_path(spark, "publish"))
