"""Tables partitioned into `team=<name>` folders, with team names that round-trip unchanged.

A name that isn't a valid partition value, such as an empty or very long one, is replaced by a surrogate.
The original is stored in the `full_team` column, which is null otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.folders import (
    NULL_PARTITION_VALUE,
    SURROGATE_PREFIX,
    to_partition_value,
    needs_surrogate,
    to_surrogate,
    extract_partition_value,
)
from deskpulse.schemas import STRING, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.tables import PARQUET, read_table, write_partitioned


def team_partition_value() -> Column:
    """Return the partition value for a row's `team`."""
    return F.coalesce(to_partition_value(F.col("team")), F.lit(NULL_PARTITION_VALUE))


def with_team_partition_columns(frame: DataFrame) -> DataFrame:
    team = F.col("team")
    return frame.withColumns(
        {
            "team": to_partition_value(team),
            "full_team": F.when(needs_surrogate(team), team),
        }
    )


def write_by_team(frame: DataFrame, path: str, table_format: str = PARQUET) -> None:
    """Overwrite the table. Files are sorted by agent, so filtering on one agent skips most of a team's data."""
    sort_by = ["agent_id"] if "agent_id" in frame.columns else []
    write_partitioned(
        with_team_partition_columns(frame), path, "team", sort_by, table_format
    )


def read_by_team(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_format: str = PARQUET,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read the table, or only the given `folders`. The schema prevents team '02' from being inferred as 2."""
    df = read_table(
        spark, path, build_schema(schema, full_team=STRING), table_format, folders
    )
    partition_value = F.coalesce("team", F.lit(NULL_PARTITION_VALUE))
    # Scan surrogate partitions separately and match them to `full_team`, so a `team` filter still prunes partitions.
    is_surrogate = partition_value.startswith(SURROGATE_PREFIX)
    full_team = F.col("full_team")
    restored_df = df.filter(
        is_surrogate & (partition_value == to_surrogate(full_team))
    ).withColumn("team", full_team)
    return df.filter(~is_surrogate).unionByName(restored_df).select(schema.names)


def read_team_partition(
    spark: SparkSession,
    path: str,
    schema: StructType,
    team: str | None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read one team's rows without opening files in other partitions."""
    team_name = F.lit(team).cast(STRING)
    df = read_table(spark, path, schema, table_format)
    return (
        df.filter(F.col("team").eqNullSafe(to_partition_value(team_name)))
        .withColumn("team", team_name)
        .select(schema.names)
    )


def read_team_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_refresh: int | None = None,
) -> DataFrame:
    """Stream the table's existing and new rows. Retrying an interrupted write may produce duplicates."""
    df = read_folder_stream(
        spark,
        path,
        build_schema(schema, full_team=STRING),
        files_per_refresh,
        ignoreMissingFiles=True,
    )
    team = F.coalesce(
        "full_team",
        F.nullif(extract_partition_value("team"), F.lit(NULL_PARTITION_VALUE)),
    )
    return df.withColumn("team", team).select(schema.names)
