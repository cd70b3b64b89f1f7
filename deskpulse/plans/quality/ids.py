"""Checks for missing ids, duplicate ids, and contacts logged under multiple ids."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.functions.labels import has_mandatory_ids, is_blank
from deskpulse.operators.joins import join_dimension
from deskpulse.operators.timeline import Timeline
from deskpulse.schemas import MANDATORY_IDS
from deskpulse.sources.workspace import materialize


def compute_id_completeness(raw_exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows that have all mandatory ids, and how many of those have a blank id."""

    def count_complete_rows(table: str, df: DataFrame) -> DataFrame:
        is_complete = has_mandatory_ids(table)
        has_blank_id = reduce(or_, map(is_blank, MANDATORY_IDS[table]))
        return df.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("total_rows"),
            F.count_if(is_complete).alias("complete_rows"),
            F.count_if(is_complete & has_blank_id).alias("blank_id_rows"),
        )

    counts = reduce(
        DataFrame.unionByName,
        (count_complete_rows(*export) for export in raw_exports.items()),
    )
    return counts.withColumn(
        "complete_pct", F.try_divide(F.col("complete_rows") * 100, "total_rows")
    )


def find_duplicate_ids(raw_exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate id with its row count (`copies`) and distinct row count (`versions`)."""

    def count_rows_per_id(table: str, df: DataFrame) -> DataFrame:
        key = df.columns[0]
        versions = df.dropna(subset=key).groupBy(df.columns).count()
        return versions.groupBy(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value")
        ).agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))

    counts = reduce(
        DataFrame.unionByName,
        (count_rows_per_id(*export) for export in raw_exports.items()),
    )
    return counts.filter("copies > 1").withColumn("conflicting", F.col("versions") > 1)


def double_logged(facts: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Return interactions that duplicate a contact under a new id, each with the original interaction's id.

    A contact is a sequence of interactions between one agent and one customer, each starting within
    `gap_seconds` of the previous one.
    """
    partition_keys = ["agent_id", "customer_id"]
    is_duplicate = utc.is_within_seconds("previous_start", "start_time", gap_seconds)
    duplicates = materialize(
        Timeline.of(
            facts.dropna(subset=["customer_id", "start_time"]),
            partition_keys,
            ["start_time", "interaction_id"],
        )
        .with_previous("previous_start", "start_time")
        .with_filled("original_id", F.when(~is_duplicate, F.col("interaction_id")))
        .rows.filter(is_duplicate)
        .select("interaction_id", "original_id", *partition_keys),
        "double-logged",
    )
    logged_counts = duplicates.groupBy("original_id").agg(
        (F.count("*") + 1).alias("times_logged")
    )
    return join_dimension(duplicates, logged_counts, ["original_id"])


def check_mandatory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each input have all mandatory ids."""
    return compute_id_completeness(Dataset(spark, data_dir).raw_exports())


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_ids(Dataset(spark, data_dir).raw_exports())


def find_double_logged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contacts that were logged again within seconds under a different id."""
    return double_logged(Dataset(spark, data_dir).facts(up_to="start_time"))
