"""Tests for compaction and customer data erasure, including interrupted runs."""

import math
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskpulse import Dataset
from deskpulse.functions.measures import with_measures
from deskpulse.jobs.upkeep import (
    ErasableInteractions,
    LeftoverFilesError,
    compact_and_report,
    compact_team_store,
)
from deskpulse.plans.agents.dashboard import agent_metrics
from deskpulse.schemas import TEAM_INTERACTIONS
from deskpulse.sources.split import TeamPartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    frame,
    interaction,
    collect_rows,
    stop_before_commit,
    read_stored_rows,
)

TARGET_BYTES = 40_000


def list_data_files(folder: Path, pattern: str = "*") -> set[Path]:
    return set(folder.rglob(f"{pattern}/*.parquet"))


def test_daily_loads_are_compacted_to_one_file_per_team(spark, sample_dir, tmp_path):
    team_by_agent = {
        agent_id: team
        for agent_id, _, team, _ in collect_rows(Dataset(spark, sample_dir).agents())
    }
    first_row_by_id = {}
    rows_by_team = defaultdict(list)
    for row in sorted(
        read_stored_rows(sample_dir, "interaction_feed"),
        key=lambda row: (row[2], row[0]),
    ):
        if None not in row[3:5] and first_row_by_id.setdefault(row[3], row) is row:
            rows_by_team[team_by_agent.get(row[4])].append(row)

    report = collect_rows(compact_team_store(spark, sample_dir, str(tmp_path)))
    expected = [
        (
            team,
            len({row[2].date() for row in rows}),
            len(rows),
            sum(row[9] == "Resolved" for row in rows),
        )
        for team, rows in rows_by_team.items()
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(
        before >= loads and size > 0 and after == 1
        for _, loads, _, _, before, size, after in report
    )
    assert len(list_data_files(tmp_path)) == len(rows_by_team)


def test_empty_feed_returns_empty_compaction_report(spark, empty_dir):
    assert compact_team_store(spark, empty_dir).collect() == []


def test_compaction_skips_compact_files_and_recovers_from_interruption(spark, tmp_path):
    rng = random.Random(0)
    table = TeamPartitionedTable(spark, str(tmp_path), TEAM_INTERACTIONS)
    all_rows = []
    loads = [
        {"02": 40, "once": 1, "": 1, "busy": 15},
        *[{"02": 1, "": 1, None: 1, "busy": 15}] * 3,
    ]
    for version, row_counts in enumerate(loads):
        teams = [team for team, count in row_counts.items() for _ in range(count)]
        rows = [
            (*interaction(f"{version}-{n}", resolution=rng.randbytes(500).hex()), t)
            for n, t in enumerate(teams)
        ]
        table.append(version, frame(spark, rows, TEAM_INTERACTIONS))
        all_rows += rows
    compact_files = list_data_files(tmp_path, "*-from-0/team=02") | list_data_files(
        tmp_path, "team=once"
    )

    with stop_before_commit():
        table.compact(TARGET_BYTES)
    assert_same_rows(table.read(), all_rows)

    report = compact_and_report(table, TARGET_BYTES).collect()
    assert {row.team: row.files_after for row in report if row.team != "busy"} == {
        "02": 2,
        "once": 1,
        "": 1,
        None: 1,
    }
    assert all(
        row.files_after <= math.ceil(row.bytes_before / (TARGET_BYTES / 2))
        for row in report
    )
    assert len(compact_files) == 2 and compact_files < (
        files_after := list_data_files(tmp_path)
    )
    assert 1 < len(list_data_files(tmp_path, "*busy")) < 4
    assert len(files_after) == sum(row.files_after for row in report)
    assert_same_rows(
        TeamPartitionedTable(spark, str(tmp_path), TEAM_INTERACTIONS).read(), all_rows
    )


@pytest.fixture
def tables(spark, tmp_path) -> ErasableInteractions:
    """Create raw and clean interaction tables with synthetic resolution notes."""
    rows = [
        (*interaction("i1", customer="gone", resolution="secret note"), "t1"),
        (*interaction("i2", customer="gone", start=None), None),
        (*interaction("i3", customer="stays", resolution="other note"), "t1"),
        (*interaction("i4", "a2", None, at(days=50), resolution="Pending"), "t2"),
    ]
    raw = [
        *(row[:7] for row in rows),
        interaction(None, customer="gone", start=at(days=20), resolution="secret too"),
    ]
    tables = ErasableInteractions(spark, str(tmp_path))
    tables.create(frame(spark, raw), frame(spark, rows, TEAM_INTERACTIONS))
    return tables


def read_stored_values(folder: Path) -> set[str]:
    arrow_tables = (
        pq.ParquetFile(file).read(["customer_id", "resolution"])
        for file in list_data_files(folder)
    )
    return {
        value
        for arrow_table in arrow_tables
        for row in collect_rows(arrow_table)
        for value in row
    }


def test_erasure_purges_customer_data_from_all_files_and_preserves_metrics(
    spark, tables, tmp_path
):
    customers_df = spark.sql(
        "SELECT explode(array('gone', 'gone', NULL)) AS customer_id"
    )
    dashboard = collect_rows(agent_metrics(with_measures(tables.clean.read())))
    unaffected = list_data_files(tmp_path, "team=t2")
    with stop_before_commit():
        tables.erase(customers_df)
    assert (tables.raw.read().count(), tables.clean.read().count()) == (5, 4)

    tables.erase(customers_df)
    values = read_stored_values(tmp_path)
    files = list_data_files(tmp_path)
    assert not values & {"gone", "secret note", "secret too"} and values >= {
        "stays",
        "other note",
        "Pending",
    }
    assert tables.raw.read().count() == 5 and unaffected < files
    assert_same_rows(agent_metrics(with_measures(tables.clean.read())), dashboard)
    tables.erase(customers_df)
    assert list_data_files(tmp_path) == files


def test_superseded_folders_from_previous_run_are_reported_but_not_deleted(
    spark, tables, tmp_path
):
    with pytest.raises(LeftoverFilesError) as exc_info:
        ErasableInteractions(spark, str(tmp_path)).erase(
            spark.sql("SELECT 'gone' AS customer_id")
        )
    stale_dirs = {
        str(file.parent)
        for file in list_data_files(tmp_path)
        if "gone" in str(pq.ParquetFile(file).read())
    }
    assert set(exc_info.value.folders) == stale_dirs and len(stale_dirs) == 5
    assert tables.clean.read().filter("customer_id = 'gone'").isEmpty()
