"""Change detection between a roster and a newer export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.operators.cleaning import min_row_per_id, with_default_name
from deskpulse.schemas import EXPORTS
from deskpulse.sources.exports import with_parsed_fields, with_parsed_timestamps

_COMPARED_COLUMNS = ("name", "team", "hire_date")
_SIDES = ("before", "after")


def diff_rosters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean two raw rosters and return the added, removed and changed records with their before and after values."""

    def prepare_roster(raw_df: DataFrame, side: str) -> DataFrame:
        clean_df = with_default_name(
            min_row_per_id(
                raw_df.toDF("person_id", *_COMPARED_COLUMNS).dropna(subset="person_id")
            )
        )
        return clean_df.select("person_id", F.struct(*_COMPARED_COLUMNS).alias(side))

    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .otherwise("changed")
    )
    diff_columns = (
        F.col(side)[name].alias(f"{name}_{side}")
        for name in _COMPARED_COLUMNS
        for side in _SIDES
    )
    return (
        prepare_roster(before, "before")
        .join(prepare_roster(after, "after"), "person_id", "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select("person_id", change_type.alias("change_type"), *diff_columns)
    )


def compare_roster_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agents and supervisors that differ between the archived CSV export and the stored rosters."""
    dataset = Dataset(spark, data_dir)

    def diff_export(export: str) -> DataFrame:
        schema = EXPORTS[export]
        archived = with_parsed_timestamps(
            with_parsed_fields(dataset.csv_lines(export), schema).select(schema.names),
            schema,
        )
        return diff_rosters(archived, dataset.raw(export)).select(
            F.lit(export).alias("dataset"), "*"
        )

    return diff_export("agents").unionByName(diff_export("supervisors"))
