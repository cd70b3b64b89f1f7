"""Fact-to-dimension joins where the dimension size and key distribution are not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.skew import sample_block_rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for `df`, which is derived from file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_source_size_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the source tables of `df`. Unlike the plan estimate, this is not inflated by joins."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < default_size)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    row_id: Sequence[str] = ("interaction_id",),
    no_larger_than: DataFrame | None = None,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Left join `fact_df` to `dimension_df` using null-safe equality.

    The dimension is broadcast if it is small enough, and shuffled otherwise. In a shuffle join, the rows
    of each hot key are salted by `row_id` into block-sized buckets, and only those keys' dimension rows
    are replicated.

    Spark overestimates the size of join results, so if the dimension comes from a join, pass a stored
    table as `no_larger_than` to bound its size. If `fact_df` comes from earlier lookups, pass the
    pre-lookup table with the same keys as `keys_as_in` to sample hot keys from it instead.
    """
    if can_broadcast(dimension_df if no_larger_than is None else no_larger_than):
        return join_null_safe(fact_df, F.broadcast(dimension_df), join_keys)

    keys_df = (fact_df if keys_as_in is None else keys_as_in).select(
        *dict.fromkeys([*join_keys, *row_id])
    )
    hot_keys_df = (
        sample_block_rows(keys_df, row_id)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("_salts"))
        .filter("_salts > 1")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # The literal makes the salt independent of the hash used for sampling.
    row_salt = F.pmod(F.xxhash64(F.lit("salt"), *row_id), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_fact_df, salted_dimension_df = (
        join_null_safe(df, F.broadcast(hot_keys_df), join_keys)
        .withColumn("_salt", salt)
        .drop("_salts")
        for df, salt in ((fact_df, row_salt), (dimension_df, exploded_salts))
    )
    return join_null_safe(
        salted_fact_df, salted_dimension_df, [*join_keys, "_salt"]
    ).drop("_salt")
