"""Value-level checks: implausible timestamps, column profiles and spelling variants."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.labels import is_blank, normalise_label
from deskpulse.functions.measures import to_minutes
from deskpulse.operators.enrichment import with_hire_date
from deskpulse.operators.spans import MAX_PLAUSIBLE_DURATION_SECONDS
from deskpulse.schemas import STRING, TIMESTAMP


def find_implausible_times(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Return one row per interaction and failed timestamp check."""
    duration_seconds = F.col("duration_seconds")
    checks = {
        "missing_start": F.isnull("start_time"),
        "missing_end": F.isnull("end_time"),
        "negative": duration_seconds < 0,
        "over_24_hours": duration_seconds > MAX_PLAUSIBLE_DURATION_SECONDS,
        "before_hire": F.col("start_time") < F.col("hire_date"),
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        with_hire_date(facts, agents)
        .select(
            "interaction_id",
            F.explode(failed_checks).alias("problem"),
            "agent_id",
            to_minutes(duration_seconds).alias("interaction_duration"),
        )
        .dropna(subset="problem")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, distinct and blank counts, maximum length and time range for string and timestamp columns.

    Each table is scanned once. Grouping by value first keeps distinct counts exact and distributed.
    Other column types are not supported.
    """
    value_counts = reduce(
        DataFrame.unionByName, (_count_values(*table) for table in tables.items())
    )
    frequency = F.col("count")
    is_not_null = F.isnotnull("text") | F.isnotnull("time")
    return (
        value_counts.groupBy("table_name", "column_name", "is_text")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_not_null, 0).otherwise(frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.when(
                F.col("is_text"),
                F.sum(F.when(is_blank("text"), frequency).otherwise(0)),
            ).alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
        .drop("is_text")
    )


def _count_values(table: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    value_structs = [
        F.struct(
            F.lit(position).alias("position"),
            (
                F.col(field.name)
                if field.dataType == STRING
                else F.lit(None).cast(STRING)
            ).alias("text"),
            (
                F.col(field.name)
                if field.dataType == TIMESTAMP
                else F.lit(None).cast(TIMESTAMP)
            ).alias("time"),
        )
        for position, field in enumerate(fields)
    ]
    value_counts = (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("position", "text", "time")
        .count()
    )
    # Add a null row with a zero count per column so that empty tables still appear in the profile.
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    return value_counts.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "table_name": F.lit(table),
            "column_name": F.get(F.lit(df.columns), F.col("position")),
            "is_text": F.get(
                F.lit([field.dataType == STRING for field in fields]), F.col("position")
            ),
        }
    )


def find_spelling_variants(
    raw_interactions: DataFrame, raw_agents: DataFrame
) -> DataFrame:
    """Find resolutions, issue types and teams that differ only in case or padding, with the most frequent spelling."""
    labels = raw_interactions.unpivot(
        [], ["resolution", "issue_type"], "column_name", "spelling"
    ).unionByName(raw_agents.unpivot([], ["team"], "column_name", "spelling"))
    spelling_counts = (
        labels.dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
    )
    label_window = (
        Window.partitionBy("column_name", normalise_label("spelling"))
        .orderBy(F.desc("row_count"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spelling_counts.withColumns(
            {
                "usual_spelling": F.first("spelling").over(label_window),
                "variants": F.count("*").over(label_window),
            }
        )
        .filter("variants > 1")
        .select("column_name", "spelling", "usual_spelling", "row_count")
    )


def check_interaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interactions whose missing or implausible timestamps distort the average duration."""
    dataset = Dataset(spark, data_dir)
    return find_implausible_times(dataset.facts(up_to="end_time"), dataset.agents())


def profile_input_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three input tables."""
    return profile_columns(Dataset(spark, data_dir).raw_exports())


def find_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels with inconsistent spellings, which exact matching would split or miscount."""
    dataset = Dataset(spark, data_dir)
    return find_spelling_variants(dataset.raw("interactions"), dataset.raw("agents"))
