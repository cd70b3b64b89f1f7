import signal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from deskpulse import cli
from deskpulse.catalog import get_all_queries
from deskpulse.cli import main
from tests.support import delivery, interaction, collect_rows, write_tables


@pytest.fixture
def base(spark, tmp_path) -> str:
    """Write synthetic CSV exports and return their directory. The second interaction has no agent ID."""
    lines = (
        "i1,a1,c1,2024-01-01 10:00:00,2024-01-01 10:03:00,Billing,Resolved\ni2,,,,,,\n"
    )
    (tmp_path / "interactions.csv").write_text(lines)
    (tmp_path / "agents.csv").write_text("a1,Ann,02,2020-01-01\n")
    (tmp_path / "supervisors.csv").write_text("s1,Sam,02,2019-01-01\n")
    return str(tmp_path)


def parse_printed_rows(capsys) -> list[list[str]]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_reports_read_batch_job_output(spark, base, capsys):
    main(["batch", base])
    assert parse_printed_rows(capsys) == [["a1", "02", "1", "3.0", "1", "1", "1.0"]]
    main(["supervisors", base])
    assert parse_printed_rows(capsys) == [["02", "Sam", "1", "3.0", "1", "1", "1.0"]]
    main(
        [
            "--rows",
            "0",
            "query",
            "reconcile_row_counts",
            base,
            "--save",
            f"{base}/counts",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{base}/counts")) == [(2, 1, 0, 1, 0, 1, 1)]


def test_exports_dir_can_differ_from_output_dir(base, tmp_path, capsys):
    main(["batch", f"{base}/outputs", "--exports-dir", base])
    assert parse_printed_rows(capsys) == [["a1", "02", "1", "3.0", "1", "1", "1.0"]]
    assert not (tmp_path / "curated").exists()


def test_save_does_not_overwrite_existing_directory(empty_dir, base, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["query", "agent_dashboard", empty_dir, "--save", base])
    assert (tmp_path / "agents.csv").exists()


def test_query_keeps_outputs_and_cleans_up_checkpoints(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", agents_csv=[("agents.csv", 1, "a1,Ann,02,")]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with pytest.raises(SystemExit, match="needs --output-dir"):
        main(["query", "ingest_rosters_csv", data_dir])
    main(["query", "ingest_rosters_csv", data_dir, "--output-dir", f"{tmp_path}/out"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/agents.parquet")) == [
        ("a1", "Ann", "02", None)
    ]
    assert set(checkpoint_dir.glob("*/*")) == paths_before


def test_quarantine_counts_rejected_lines(base, capsys):
    main(["quarantine", base])
    assert parse_printed_rows(capsys) == [["interactions", "missing_id", "1"]]


def test_merge_creates_store_and_prints_dashboard(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        interactions=[interaction("i1")],
        interaction_feed=[delivery(1, interaction("i2"))],
    )
    main(
        [
            "merge",
            f"{tmp_path}/store",
            f"{data_dir}/interaction_feed.parquet",
            "--start-from",
            data_dir,
        ]
    )
    assert parse_printed_rows(capsys) == [["a1", "2", "1.0", "2", "2", "1.0"]]


def test_streaming_job_with_once_flag_processes_available_data(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        agents=[("a1", "Ann", "02", None)],
        interaction_feed=[delivery(1, interaction("i1"))],
    )
    spark.read.parquet(f"{data_dir}/interaction_feed.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    command = [
        "live",
        "supervisor-dashboard",
        f"{tmp_path}/landing",
        f"{tmp_path}/job",
        "--once",
    ]
    with pytest.raises(SystemExit, match="needs --rosters"):
        main(command)
    main([*command, "--rosters", data_dir, "--record-metrics"])
    assert parse_printed_rows(capsys) == [["02", "1", "1.0", "1", "1", "1.0"]]
    (metrics,) = spark.read.parquet(f"{tmp_path}/job/service_metrics/rows").collect()
    assert (
        metrics.records == 1
        and 0 < metrics.processing_seconds < metrics.latency_seconds < 600
    )


@pytest.mark.parametrize("request_to_stop", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_streaming_job_gracefully(
    spark, tmp_path, monkeypatch, request_to_stop
):
    original_handler = signal.getsignal(request_to_stop)
    (tmp_path / "landing").mkdir()
    monkeypatch.setattr(
        cli, "_show", lambda result, args: signal.raise_signal(request_to_stop)
    )
    main(["live", "agent-dashboard", f"{tmp_path}/landing", f"{tmp_path}/job"])
    assert (
        spark.streams.active == []
        and signal.getsignal(request_to_stop) is original_handler
    )
