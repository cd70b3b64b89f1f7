import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from deskpulse.schemas import AGENTS
from deskpulse.sources import tables, workspace
from deskpulse.sources.by_team import read_by_team, read_team_partition, write_by_team
from deskpulse.sources.filesystem import OwnedFolders, exists
from deskpulse.sources.tables import (
    read_table,
    save_named_table,
    write_partitioned,
    write_table,
)
from tests.awkward_data import EDGE_CASE_TEAMS
from tests.support import assert_same_rows, at, frame, collect_rows, settings

AGENT_ROWS = [
    (f"a{i}", "Ann", team, at(seconds=0.000001))
    for i, team in enumerate(EDGE_CASE_TEAMS)
]


@pytest.fixture
def stored(spark, tmp_path) -> str:
    write_by_team(frame(spark, AGENT_ROWS, AGENTS), str(tmp_path))
    return str(tmp_path)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_all_team_names_round_trip(spark, tmp_path, table_format):
    write_by_team(frame(spark, AGENT_ROWS, AGENTS), str(tmp_path), table_format)
    assert_same_rows(
        read_by_team(spark, str(tmp_path), AGENTS, table_format), AGENT_ROWS
    )
    assert len(list(tmp_path.glob(f"team=*/*.snappy.{table_format}"))) == len(
        EDGE_CASE_TEAMS
    )


def test_self_describing_format_is_read_without_explicit_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PLAIN_FORMATS", set())
    write_by_team(frame(spark, AGENT_ROWS, AGENTS), str(tmp_path), "orc")
    assert_same_rows(read_by_team(spark, str(tmp_path), AGENTS, "orc"), AGENT_ROWS)


def test_each_team_partition_can_be_read_individually(spark, stored):
    for row in AGENT_ROWS:
        assert collect_rows(read_team_partition(spark, stored, AGENTS, row[2])) == [row]
    assert read_team_partition(spark, stored, AGENTS, "no such team").isEmpty()


def test_reading_one_team_prunes_other_partitions(spark, stored, tmp_path):
    for path in tmp_path.glob("team=*/*.parquet"):
        if path.parent.name != "team=02":
            # Corrupt the other partitions' files so that reading any of them fails.
            path.write_bytes(b"not parquet")
    assert read_team_partition(spark, stored, AGENTS, "02").count() == 1
    assert read_by_team(spark, stored, AGENTS).filter("team = '02'").count() == 1


def test_overwrite_removes_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, stored
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_by_team(frame(spark, AGENT_ROWS[:1], AGENTS), stored)
    assert collect_rows(read_by_team(spark, stored, AGENTS)) == AGENT_ROWS[:1]


def test_skewed_team_is_written_by_multiple_tasks(spark, tmp_path):
    columns = ["string(id) AS agent_id", "if(id % 9 > 0, 'big', 'x') AS team"]
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr(*columns)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        write_by_team(skewed_df, str(tmp_path))
    assert len(list(tmp_path.glob("team=big/*.parquet"))) >= 4


def test_single_partition_column_can_be_passed_as_string(spark, tmp_path):
    write_partitioned(frame(spark, AGENT_ROWS, AGENTS), str(tmp_path), "name")
    assert (tmp_path / "name=Ann").is_dir()


def test_managed_table_is_overwritten(spark):
    save_named_table(frame(spark, AGENT_ROWS, AGENTS), "staff")
    assert (
        collect_rows(save_named_table(frame(spark, AGENT_ROWS[:1], AGENTS), "staff"))
        == AGENT_ROWS[:1]
    )


def test_failed_reads_and_writes_raise(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(AnalysisException):
        read_table(spark, f"{tmp_path}/missing", AGENTS)
    with pytest.raises(Py4JJavaError):
        write_table(frame(spark, AGENT_ROWS, AGENTS), f"{tmp_path}/file/table")
    with pytest.raises(AnalysisException):
        write_partitioned(
            frame(spark, AGENT_ROWS, AGENTS), f"{tmp_path}/table", "no_such_column"
        )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_scratch_removes_only_tables_created_in_its_scope(spark):
    retained_df = workspace.materialize(spark.range(3), "lasting")
    with pytest.raises(ZeroDivisionError), workspace.temporary_scratch(spark):
        files = workspace.materialize(spark.range(3), "passing").inputFiles()
        raise ZeroDivisionError
    assert files and not any(exists(spark, path) for path in files)
    assert retained_df.count() == 3


def test_keeping_latest_removes_previous_step_and_cleans_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace.keeping_latest(
        spark, "steps"
    ) as materialize_step:
        retained_df = workspace.materialize(spark.range(3), "steps")
        first_df = materialize_step(retained_df)
        previous_files = first_df.inputFiles()
        second_df = materialize_step(first_df.filter("id > 0"))
        latest_files = second_df.inputFiles()
        assert (
            second_df.count() == 2
            and previous_files
            and not any(exists(spark, path) for path in previous_files)
        )
        raise ZeroDivisionError
    assert latest_files and not any(exists(spark, path) for path in latest_files)
    assert retained_df.count() == 3


def test_preexisting_folder_cannot_be_removed(spark, tmp_path):
    owned_folders = OwnedFolders()
    owned_folders.claim(spark, str(tmp_path))
    with pytest.raises(KeyError):
        owned_folders.remove(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.a.setting.nobody.made")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        workspace.shared_folder(spark)


def test_write_with_metrics_returns_aggregates_for_empty_input(spark, tmp_path):
    empty_df = spark.range(9).groupBy("id").count().filter("count > 1")
    _, metrics = workspace.write_with_metrics(
        empty_df, str(tmp_path), rows=F.count("*"), top=F.max("id")
    )
    assert metrics == {"rows": 0, "top": None}
