"""Tests that Timeline matches standard window functions while splitting skewed keys across tasks."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.operators.skew import (
    BLOCK_ROWS_SETTING,
    get_max_blocks,
    sample_block_rows,
)
from deskpulse.operators.timeline import SkewAwareTimeline, Timeline
from tests.support import assert_same_rows, get_physical_plan, settings

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with sparse values: a third share one key and timestamp, and a third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'tied' WHEN 1 THEN NULL ELSE string(id % 400) END AS key",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 > 0 THEN pmod(hash(id), 50) END AS at",
        "id",
        "CASE WHEN pmod(hash(id), 300) = 0 THEN id END AS rare",
    )


@pytest.mark.parametrize(
    ("block_rows", "is_split"), [(1, True), (100, True), (200, True), (10**9, False)]
)
def test_results_match_standard_window_functions(spark, events, block_rows, is_split):
    asc_window = Window.partitionBy("key").orderBy("at", "id")
    desc_window = Window.partitionBy("key").orderBy(F.desc("at"), F.desc("id"))
    with settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)}):
        timeline = Timeline.of(events, ["key"], ["at", "id"])
    assert isinstance(timeline, SkewAwareTimeline) == is_split
    assert_same_rows(
        timeline.with_next("next", "id")
        .with_previous("previous", "id")
        .with_filled("filled", F.col("rare"))
        .rows,
        events.select(
            "*",
            *(
                expr.over(asc_window)
                for expr in (F.lead("id"), F.lag("id"), F.last("rare", True))
            ),
        ),
    )
    assert_same_rows(
        timeline.with_next("next", "id").with_row_number("number").rows,
        events.select(
            "*", F.lead("id").over(asc_window), F.row_number().over(asc_window)
        ),
    )
    assert_same_rows(
        timeline.with_filled("ahead", F.col("rare"), backward=True).rows,
        events.select("*", F.last("rare", True).over(desc_window)),
    )
    position_window = Window.partitionBy("key").orderBy("position")
    assert_same_rows(
        timeline.with_position("position").rows.select(
            "id", F.rank().over(position_window)
        ),
        events.select("id", F.row_number().over(asc_window)),
    )


def test_skewed_key_with_identical_timestamps_is_split(spark, events):
    with settings(spark, {BLOCK_ROWS_SETTING: "50"}):
        block_sizes = (
            Timeline.of(events, ["key"], ["at", "id"])
            .heavy.frame.groupBy("key", "_block")
            .count()
            .collect()
        )
    assert sum(row.key == "tied" for row in block_sizes) > 20
    assert max(row["count"] for row in block_sizes) < NUM_ROWS / 15


def test_sample_size_is_capped_at_max_blocks(spark, events):
    with settings(spark, {BLOCK_ROWS_SETTING: "1"}):
        assert sample_block_rows(events, ["id"]).count() == min(
            get_max_blocks(spark), NUM_ROWS
        )


def test_query_planning_stays_fast_with_many_shuffle_partitions(spark, events):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "100000", BLOCK_ROWS_SETTING: "1"}
    ):
        start_time = time.monotonic()
        filled_df = (
            Timeline.of(events, ["key"], ["at", "id"])
            .with_filled("filled", F.col("rare"))
            .rows
        )
        assert len(get_physical_plan(filled_df)) < 100_000
    assert time.monotonic() - start_time < 60
