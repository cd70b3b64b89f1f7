import pytest
from pyspark.sql import functions as F

from deskpulse.operators.joins import can_broadcast, join_dimension
from deskpulse.operators.skew import BLOCK_ROWS_SETTING
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

NUM_ROWS = 9000
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BLOCK_ROWS_SETTING: "60",
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 700 END AS key"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    """Return a dimension table with no keys of 500 or above, duplicate keys below 100, and one null key."""
    return spark.range(601).selectExpr(
        "CASE WHEN id < 600 THEN id % 500 END AS key", "id AS detail"
    )


def nested_loop_join(facts_df, dim_df) -> list[tuple]:
    dim_rows = collect_rows(dim_df)
    return [
        (row_id, key, detail)
        for row_id, key in collect_rows(facts_df)
        for detail in [detail for dim_key, detail in dim_rows if dim_key == key]
        or [None]
    ]


def test_small_dimension_is_broadcast_without_shuffle(rows, dimension):
    joined_df = join_dimension(rows, dimension, ["key"], ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, nested_loop_join(rows, dimension))


def test_large_dimension_uses_sort_merge_join_and_mitigates_skew(
    spark, rows, dimension
):
    with settings(spark, NO_BROADCAST):
        assert not can_broadcast(dimension)
        joined_df = join_dimension(rows, dimension, ["key"], ["id"])
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, nested_loop_join(rows, dimension))
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < NUM_ROWS / 4


def test_chained_joins_detect_skew_on_original_input(spark, rows, dimension):
    with settings(spark, NO_BROADCAST):
        joined_df = rows
        for step in range(3):
            joined_df = join_dimension(
                joined_df,
                dimension.toDF("key", f"detail{step}"),
                ["key"],
                ["id"],
                keys_as_in=rows,
            )
        assert get_physical_plan(joined_df).count("SortMergeJoin") == 3
