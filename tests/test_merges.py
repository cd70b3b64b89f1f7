"""Tests for stored tables under repeated, out-of-order and interrupted updates."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from deskpulse import Dataset
from deskpulse.jobs.corrections import (
    InteractionStore,
    refresh_daily_totals,
    refresh_dashboard,
)
from deskpulse.jobs.transfers import StoredRoster, TeamInteractions
from deskpulse.schemas import (
    AGENT_UPDATES,
    AGENTS,
    FEED,
    LONG,
    TEAM_INTERACTIONS,
    STRING,
    build_schema,
)
from deskpulse.sources.appended import AppendTable
from deskpulse.sources.replay import split_feed_into_loads
from deskpulse.sources.split import PartitionedTable
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sql import load_sql_definition
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    at,
    delivery,
    frame,
    interaction,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    stop_before_commit,
    read_stored_rows,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)
INITIAL_ROWS = [("a", 1), ("b", 2), ("c", 2), ("d", None)]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "value")
    table.replace(0, frame(spark, INITIAL_ROWS, KEY_VALUE_SCHEMA))
    return table


def test_replace_overwrites_partitions_and_append_adds_rows(spark, table):
    table.replace(
        1, frame(spark, [("e", 2), ("f", None)], KEY_VALUE_SCHEMA), parts=[1, 2, 9]
    )
    table.append(2, frame(spark, [("g", None)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("e", 2), ("f", None), ("g", None)])
    assert_same_rows(table.read([None, 1]), [("f", None), ("g", None)])
    assert_same_rows(table.read(version=0), INITIAL_ROWS)


def test_committed_version_is_not_overwritten(spark, table):
    for key in ("first try", "second try"):
        table.replace(1, frame(spark, [(key, 1)], KEY_VALUE_SCHEMA))
    assert collect_rows(table.read([1])) == [("first try", 1)]


def test_update_commits_when_success_markers_are_disabled(spark, table):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.replace(1, frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert table.latest() == 1


def test_interrupted_update_is_not_visible_and_can_be_retried(spark, table):
    fail_on_last_row_expr = "if(id = 79, raise_error('stop'), 1L) AS value"
    failing_df = spark.range(80, numPartitions=4).selectExpr(
        "string(id) AS key", fail_on_last_row_expr
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(1, failing_df)
    with stop_before_commit():
        table.replace(1, frame(spark, [("half", 1)], KEY_VALUE_SCHEMA), parts=[2])
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.replace(1, frame(spark, [("whole", 3)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("whole", 3)])


def test_writer_deletes_only_its_own_expired_partitions(spark, table, tmp_path):
    writer = PartitionedTable(
        spark, table.path, KEY_VALUE_SCHEMA, "value", kept_versions=2
    )
    for version in range(1, 5):
        writer.replace(
            version,
            frame(
                spark,
                [(str(version), 2), *[("lasting", 3)] * (version == 1)],
                KEY_VALUE_SCHEMA,
            ),
        )
    retained = {
        (path.parent.name[-1], path.name[-1]) for path in tmp_path.glob("*/value=[23]")
    }
    assert retained == {("0", "2"), ("1", "3"), ("3", "2"), ("4", "2")} and list(
        writer.folders()
    ) == [0, 1, 3, 4]
    assert_same_rows(
        writer.read(version=3), [("a", 1), ("3", 2), ("lasting", 3), ("d", None)]
    )


def test_snapshot_overwrites_entire_table(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, kept_versions=2)
    assert collect_rows(snapshots.read()) == []
    for version in range(3):
        snapshots.replace(version, frame(spark, [("a", version)], KEY_VALUE_SCHEMA))
    assert collect_rows(snapshots.read()) == [("a", 2)] and list(
        snapshots.folders()
    ) == [1, 2]


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for refresh_id in (0, 0, 1):
        table.append(refresh_id, frame(spark, [("a", refresh_id)], KEY_VALUE_SCHEMA))
    next(tmp_path.glob("rows/refresh=*1/_SUCCESS")).unlink()
    assert collect_rows(table.read()) == [("a", 0)]
    table.append(1, frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_merge_handles_out_of_order_and_duplicate_batches_with_skipped_refreshes(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    InteractionStore(spark, str(tmp_path)).create(data.interactions())
    first, second, third = split_feed_into_loads(data.feed(), 3)
    for batch_df, should_refresh in [
        (third, True),
        (second, False),
        (third, False),
        (first, True),
    ]:
        store = InteractionStore(spark, str(tmp_path))
        store.merge(batch_df)
        if should_refresh:
            refresh_dashboard(store)

    assert_same_rows(
        store.read(), run_sql(load_sql_definition("upsert_interactions"), awkward_dir)
    )
    assert_same_rows(
        refresh_dashboard(store),
        run_sql(load_sql_definition("refresh_agent_dashboard"), awkward_dir),
    )


def test_correction_updates_totals_and_rewrites_only_affected_day_partitions(
    spark, tmp_path
):
    store = InteractionStore(spark, str(tmp_path))
    store.create(
        frame(
            spark,
            [interaction("i1", "a1"), interaction("i2", "a2", start=at("2024-01-05"))],
        )
    )
    store.merge(
        frame(
            spark, [delivery(1, interaction("i1", "a2", start=at("2024-01-02")))], FEED
        )
    )

    assert collect_rows(refresh_dashboard(store)) == [("a2", 2, 1.0, 2, 2, 1.0)]
    totals = refresh_daily_totals(store)
    assert sorted(row.start_date.day for row in totals.read().collect()) == [2, 5]
    rewritten_days = sorted(
        int(path.name.removeprefix("day=")) for path in tmp_path.glob("days/*1/day=*")
    )
    assert [at("1970-01-01", days=epoch_day).day for epoch_day in rewritten_days] == [
        1,
        2,
    ]


def test_reverted_row_is_marked_unchanged(spark, tmp_path):
    store = InteractionStore(spark, f"{tmp_path}/it's a store")
    store.create(frame(spark, [interaction("i1")]))
    with stop_before_commit():
        store.merge(frame(spark, [delivery(9, interaction("lost"))], FEED))
    for seq, (agent, expected) in enumerate([("a2", "updated"), ("a1", "unchanged")]):
        store.merge(frame(spark, [delivery(seq, interaction("i1", agent))], FEED))
        assert collect_rows(store.read()) == [(*interaction("i1", agent), expected)]


def test_merges_write_only_deltas_and_reads_avoid_shuffles(spark, sample_dir, tmp_path):
    data = Dataset(spark, sample_dir)
    InteractionStore(spark, str(tmp_path)).create(data.interactions())
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "13"}):
        store = InteractionStore(spark, str(tmp_path))
        for seq in range(18):
            store.merge(
                frame(spark, [delivery(seq, interaction(f"new{seq % 2}"))], FEED)
            )
        plans = [get_physical_plan(df) for df in (store.read(), store.signed_facts(18))]
    assert all("Exchange" not in plan and "ShuffledHashJoin" in plan for plan in plans)
    assert spark.read.parquet(*list(store.table.folders().values())[1:]).count() == 18


def test_merge_into_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InteractionStore(spark, str(tmp_path)).merge(frame(spark, [], FEED))


def list_written_team_partitions(base_dir: Path, version: int) -> set[str]:
    return {path.name for path in base_dir.glob(f"*/version=*{version}/team=*")}


def test_transfer_empties_old_team_partition_and_skips_unaffected_teams(
    spark, tmp_path
):
    store = TeamInteractions(spark, str(tmp_path))
    rows = [
        (*interaction("i1", "a1"), "old"),
        (*interaction("i2", "a2"), "new"),
        (*interaction("i3", "a3"), "other"),
    ]
    store.create(frame(spark, rows, TEAM_INTERACTIONS))
    updates_df = frame(
        spark,
        [(1, at(), "a1", "Ann", "new", None), (2, at(), "a3", "Cy", "other", None)],
        AGENT_UPDATES,
    )

    assert_same_rows(
        store.move(updates_df),
        [("old", 1, 1, 0, 0), ("new", 1, 0, 1, 2), ("other", 1, 0, 0, 1)],
    )
    assert list_written_team_partitions(tmp_path, 1) == {"team=old", "team=new"}
    assert [path[-10:] for path in store.table.superseded()] == [
        "0/team=new",
        "0/team=old",
    ]
    assert store.move(updates_df).agg(F.sum("moved_in")).first()[0] == 0
    assert_same_rows(
        store.table.read()["interaction_id", "team"],
        [("i1", "new"), ("i2", "new"), ("i3", "other")],
    )


def build_loads_newest_first(spark, data_dir: str) -> list:
    updates = sorted(
        read_stored_rows(data_dir, "agent_updates"),
        key=lambda row: row[1::-1],
        reverse=True,
    )
    return [
        frame(spark, updates[start : start + 40], AGENT_UPDATES)
        for start in range(0, len(updates), 40)
    ]


def test_transfers_in_reverse_order_match_full_rebuild(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    store = TeamInteractions(spark, str(tmp_path))
    team_by_agent = {
        row[0]: row[2]
        for row in collect_rows(
            run_sql(load_sql_definition("upsert_agents"), awkward_dir)
        )
    }
    store.create(data.interactions().join(data.agents(), "agent_id", "left"))
    for batch_df in build_loads_newest_first(spark, awkward_dir):
        store.move(batch_df)
    assert_same_rows(
        store.table.read(),
        [
            (*row, team_by_agent.get(row[1]))
            for row in collect_rows(data.interactions())
        ],
    )


def test_reversed_and_replayed_roster_updates_match_single_upsert(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    roster = StoredRoster(spark, str(tmp_path))
    roster.create(data.agents())
    for batch_df in [
        *build_loads_newest_first(spark, awkward_dir),
        data.agent_updates(),
    ]:
        roster.merge(batch_df)
    assert_same_rows(
        roster.read(), run_sql(load_sql_definition("upsert_agents"), awkward_dir)
    )
    assert roster.table.latest() == 4 and not list_written_team_partitions(tmp_path, 4)


def test_agent_returning_to_original_team_is_marked_unchanged(spark, tmp_path):
    roster = StoredRoster(spark, str(tmp_path))
    roster.create(frame(spark, [("a1", "Ann", "home", None)], AGENTS))
    for seq, (team, expected) in enumerate(
        [("away", "updated"), ("home", "unchanged")]
    ):
        roster.merge(
            frame(spark, [(seq, at(), "a1", "Ann", team, None)], AGENT_UPDATES)
        )
        assert collect_rows(roster.read()) == [("a1", "Ann", team, None, expected)]
