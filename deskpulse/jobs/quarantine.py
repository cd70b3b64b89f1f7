"""Strict ingestion: parse valid lines into typed rows, and quarantine the rest with a rejection reason."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.labels import has_mandatory_ids
from deskpulse.functions.utc import parse_iso
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.schemas import EXPORTS
from deskpulse.sources.exports import (
    get_timestamp_columns,
    with_parsed_fields,
    with_parsed_timestamps,
)
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import new_scratch_path


def validate_lines(lines: DataFrame, export: str) -> DataFrame:
    """Parse each non-blank line into string fields and set `reason` to its first failed check, if any."""
    schema = EXPORTS[export]
    bad_timestamps = (
        F.isnotnull(name) & parse_iso(F.col(name)).isNull()
        for name in get_timestamp_columns(schema)
    )
    reason = (
        F.when(F.col("raw_line") == ",".join(schema.names), "header")
        .when(F.isnotnull("miscounted"), "field_count")
        .when(reduce(or_, bad_timestamps), "bad_time")
        .when(~has_mandatory_ids(export), "missing_id")
    )
    return with_parsed_fields(lines, schema).withColumn("reason", reason)


def load_with_quarantine(
    spark: SparkSession, lines_by_export: Mapping[str, DataFrame], layout: StorageLayout
) -> DataFrame:
    """Overwrite each export's table with its valid rows and the quarantine table with the rest; return the latter."""
    tables, rejected_dfs = {}, []
    for export, lines in lines_by_export.items():
        validated = validate_lines(lines, export)
        schema = EXPORTS[export]
        tables[layout.stored(export)] = with_parsed_timestamps(
            validated.filter("reason IS NULL").select(schema.names), schema
        )
        rejected_dfs.append(
            validated.dropna(subset="reason").select(
                F.lit(export).alias("dataset"),
                "file_name",
                "line_no",
                "reason",
                "raw_line",
            )
        )
    tables[layout.quarantine] = reduce(DataFrame.unionByName, rejected_dfs)
    return run_concurrently(
        spark, tables, lambda path: write_table(tables[path], path)
    )[layout.quarantine]


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three archived exports with strict validation and return the rejected lines."""
    dataset = Dataset(spark, data_dir)
    layout = StorageLayout(output_dir or new_scratch_path(spark, "quarantine"))
    return load_with_quarantine(
        spark, {export: dataset.csv_lines(export) for export in EXPORTS}, layout
    )
