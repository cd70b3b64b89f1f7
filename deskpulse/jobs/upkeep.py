"""Table maintenance: small-file compaction and customer data erasure.

Both jobs write new files before deleting superseded ones, so they are safe to interrupt and rerun. A run deletes
only folders that it wrote itself. Superseded folders from earlier runs are reported for their owner to delete.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.jobs.concurrently import run_concurrently
from deskpulse.operators.cleaning import get_earliest_deliveries
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.joins import join_dimension
from deskpulse.schemas import (
    INTERACTIONS,
    LONG,
    TEAM_INTERACTIONS,
    STRING,
    build_schema,
)
from deskpulse.sources.by_team import team_partition_value
from deskpulse.sources.filesystem import list_data_file_sizes
from deskpulse.sources.split import (
    TARGET_FILE_BYTES,
    PartitionedTable,
    TeamPartitionedTable,
)
from deskpulse.sources.tables import create_literal_df
from deskpulse.sources.workspace import materialize, new_scratch_path, temporary_scratch

logger = logging.getLogger(__name__)

# The issue type that marks a customer's data erasure request.
ERASURE_REQUEST = "Data Request"

_FILE_STATS_SCHEMA = build_schema(
    folder=STRING, loads=LONG, files_before=LONG, bytes_before=LONG, files_after=LONG
)


class LeftoverFilesError(RuntimeError):
    """Raised when the tables are redacted but superseded folders from an earlier run still contain the old rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"To finish the erasure, remove these replaced folders: {', '.join(folders)}"
        )
        self.folders = folders


class ErasableInteractions:
    """Raw interactions partitioned by start week and clean interactions partitioned by team, stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = PartitionedTable(
            spark, f"{folder}/raw", build_schema(INTERACTIONS, week=LONG), "week"
        )
        self.clean = TeamPartitionedTable(spark, f"{folder}/clean", TEAM_INTERACTIONS)

    def create(self, raw_df: DataFrame, clean_df: DataFrame) -> None:
        """Initialise both tables, unless an earlier run already has. `clean_df` must have a `team` column."""
        initial_dfs = {
            self.raw: raw_df.withColumn(
                "week", F.floor(utc.to_epoch_day("start_time") / 7)
            ),
            self.clean: clean_df,
        }
        run_concurrently(
            self.spark, initial_dfs, lambda table: table.replace(0, initial_dfs[table])
        )

    def erase(self, customers: DataFrame) -> None:
        """Null out `customer_id` in all rows of `customers`, along with `resolution` unless it is the resolved label.

        Only the week and team partitions containing such rows are rewritten. Dashboard metrics are unaffected.
        """
        with temporary_scratch(self.spark):
            customer_ids = materialize(
                customers.select("customer_id").dropna().distinct(), "erased-customers"
            )
            partition_exprs = {
                self.raw: F.col("week"),
                self.clean: team_partition_value(),
            }

            def redact_table(table: PartitionedTable) -> list[str]:
                customer_partitions = (
                    table.read()
                    .select("customer_id", partition_exprs[table].alias("part"))
                    .distinct()
                )
                partitions = [
                    value
                    for (value,) in customer_partitions.join(
                        customer_ids, "customer_id"
                    )
                    .select("part")
                    .distinct()
                    .collect()
                ]
                if partitions:
                    table.replace(
                        table.latest() + 1,
                        _redact_customers(table.read(partitions), customer_ids),
                    )
                return table.remove_superseded()

            stale_paths = [
                path
                for paths in run_concurrently(
                    self.spark, partition_exprs, redact_table
                ).values()
                for path in paths
            ]
        if stale_paths:
            raise LeftoverFilesError(stale_paths)


def _redact_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    is_unmatched = F.isnull("is_listed")
    return join_dimension(
        df, customers.withColumn("is_listed", F.lit(True)), ["customer_id"]
    ).withColumns(
        {
            "customer_id": F.when(is_unmatched, F.col("customer_id")),
            "resolution": F.when(
                is_unmatched | measures.is_resolved(), F.col("resolution")
            ),
        }
    )


def append_daily_loads(table: TeamPartitionedTable, deliveries: DataFrame) -> None:
    """Append `deliveries` to a new table, one load per UTC ingestion day. A rerun appends only the missing loads."""
    with_day = deliveries.select(
        *table.schema.names, utc.to_epoch_day("ingested_at").alias("day")
    )
    with temporary_scratch(table.spark):
        staging_table = PartitionedTable(
            table.spark, new_scratch_path(table.spark, "loads"), with_day.schema, "day"
        )
        staging_table.replace(0, with_day)
        for version, day in enumerate(sorted(map(int, staging_table.parts()))):
            table.append(version, staging_table.read([day]))


def compact_and_report(
    table: TeamPartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an interactions table. Return per-team load and file stats before, and row and file counts after."""

    def get_file_sizes() -> dict[str, list[int]]:
        folders = table.parts()
        return {
            team: [
                size
                for path in folders[team]
                for size in list_data_file_sizes(table.spark, path)
            ]
            for team in folders
        }

    load_counts = {team: len(folders) for team, folders in table.parts().items()}
    sizes_before = get_file_sizes()
    table.compact(target_bytes)
    if stale_paths := table.remove_superseded():
        logger.warning(
            "These folders of earlier runs are replaced and can be removed: %s",
            ", ".join(stale_paths),
        )
    sizes_after = get_file_sizes()
    stats_rows = [
        (team, load_counts[team], len(sizes), sum(sizes), len(sizes_after[team]))
        for team, sizes in sizes_before.items()
    ]
    file_stats = create_literal_df(table.spark, stats_rows, _FILE_STATS_SCHEMA)
    return (
        table.read()
        .groupBy("team")
        .agg(
            F.count("*").alias("num_interactions"),
            F.count_if(measures.is_resolved()).alias("resolved_interactions"),
        )
        .join(file_stats, team_partition_value() == F.col("folder"))
        .select(
            "team",
            "loads",
            "num_interactions",
            "resolved_interactions",
            *_FILE_STATS_SCHEMA.names[2:],
        )
    )


def compact_team_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append the feed to a team-partitioned table in daily loads, compact its small files and return per-team stats."""
    dataset = Dataset(spark, data_dir)
    table = TeamPartitionedTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'upkeep')}/delivered_by_team",
        TEAM_INTERACTIONS,
    )
    append_daily_loads(
        table, with_team(get_earliest_deliveries(dataset.feed()), dataset.agents())
    )
    return compact_and_report(table, target_bytes)


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Write the interactions, erase `customers` (by default, those who requested it) and return the clean table."""
    dataset = Dataset(spark, data_dir)
    tables = ErasableInteractions(
        spark, output_dir or new_scratch_path(spark, "upkeep")
    )
    tables.create(
        dataset.raw("interactions"), with_team(dataset.interactions(), dataset.agents())
    )
    tables.erase(
        tables.clean.read().filter(F.col("issue_type") == ERASURE_REQUEST)
        if customers is None
        else customers
    )
    return tables.clean.read()
