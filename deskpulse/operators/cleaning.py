"""Mandatory id filtering, deduplication and default names.

When an id has several versions, the row that sorts first is kept, comparing all columns in schema order
with nulls last. The result is therefore independent of row order, partitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import schemas
from deskpulse.functions import measures
from deskpulse.functions.labels import has_mandatory_ids

# Default for a missing agent or supervisor name.
UNKNOWN_NAME = "Unknown"


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys are grouped together.

    Spark also applies the one-row limit before the shuffle, so each map task emits at most one row
    per key. Leading with the key's hash lets both sorts compare integers
    instead of ids that share a long prefix.
    """
    window = Window.partitionBy("_key_hash", *key_cols).orderBy(*order_by)
    ranked_df = df.withColumn("_key_hash", F.hash(*key_cols)).withColumn(
        "_place", F.row_number().over(window)
    )
    return ranked_df.filter("_place = 1").drop("_key_hash", "_place")


def min_row_per_id(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, keeping the row that sorts first by the remaining columns."""
    id_col, *other_cols = df.columns
    return first_per_key(df, [id_col], [F.asc_nulls_last(name) for name in other_cols])


def with_mandatory_ids(interactions: DataFrame) -> DataFrame:
    """Drop interactions with a missing interaction id or agent id."""
    return interactions.filter(has_mandatory_ids())


def with_default_name(df: DataFrame) -> DataFrame:
    return df.withColumn("name", F.coalesce("name", F.lit(UNKNOWN_NAME)))


def clean_interactions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate interactions. Ids are validated first, so a version without an agent never replaces a valid one."""
    return min_row_per_id(with_mandatory_ids(raw_df).select(schemas.INTERACTIONS.names))


def build_interaction_facts(raw_df: DataFrame, up_to: str = "resolution") -> DataFrame:
    """Return the rows of `clean_interactions` with `duration_seconds` added and `resolution` replaced by `resolved`.

    This shuffles less data than cleaning full rows. Columns after `up_to` cannot affect the deduplicated
    values of earlier columns, so they are pruned. `resolution`, which may hold long notes,
    is reduced before the shuffle to its sort position relative to the resolved label.
    """
    columns = schemas.INTERACTIONS.names[: schemas.INTERACTIONS.names.index(up_to) + 1]
    valid_df = with_mandatory_ids(raw_df).select(columns)
    derived_cols = {}
    if "end_time" in columns:
        derived_cols["duration_seconds"] = measures.duration_seconds()
    if "resolution" in columns:
        valid_df = valid_df.withColumn("resolution", _resolution_sort_key())
        derived_cols["resolved"] = F.col("resolution").eqNullSafe(True)
    return min_row_per_id(valid_df).withColumns(derived_cols).drop("resolution")


def version_sort_key() -> Column:
    """Return a key whose minimum identifies the interaction version to keep. Used by streams, which can't sort."""
    sort_cols = [*map(F.col, schemas.INTERACTIONS.names[1:-1]), _resolution_sort_key()]
    return F.struct(
        *(field for column in sort_cols for field in (column.isNull(), column))
    )


def clean_agents(raw_df: DataFrame) -> DataFrame:
    return with_default_name(min_row_per_id(raw_df.select(schemas.AGENTS.names)))


def clean_supervisors(raw_df: DataFrame) -> DataFrame:
    return with_default_name(min_row_per_id(raw_df.select(schemas.SUPERVISORS.names)))


def get_earliest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the earliest ingested valid record for each interaction."""
    return first_per_key(
        with_mandatory_ids(feed_df),
        ["interaction_id"],
        [F.asc("ingested_at"), F.asc("delivery_id")],
    )


def get_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the latest ingested valid record for each interaction."""
    newest_first = [F.desc("ingested_at"), F.desc("delivery_id")]
    return first_per_key(with_mandatory_ids(feed_df), ["interaction_id"], newest_first)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest roster update for each agent."""
    newest_first = [F.desc("valid_from"), F.desc("update_id")]
    return with_default_name(
        first_per_key(updates_df.dropna(subset="agent_id"), ["agent_id"], newest_first)
    )


def _resolution_sort_key() -> Column:
    """Encode how `resolution` sorts against the resolved label: before (false), equal (true), after or missing (null)."""
    resolution = F.col("resolution")
    return F.when(resolution <= measures.RESOLVED, resolution == measures.RESOLVED)
