"""Validate CSV ingestion against a character-by-character reference parser."""

import gzip
import re
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from deskpulse import Dataset
from deskpulse.jobs.batch import csv_to_dashboard_batch, run_batch
from deskpulse.jobs.ingest import (
    IncompleteExportError,
    ingest_interactions_csv,
    ingest_rosters_csv,
)
from deskpulse.jobs.quarantine import quarantine_csv_lines
from deskpulse.schemas import (
    AGENTS,
    ENRICHED_INTERACTIONS,
    EXPORTS,
    MANDATORY_IDS,
    SUPERVISORS,
    TIMESTAMP,
)
from deskpulse.sources.by_team import read_by_team
from deskpulse.sources.exports import read_csv, read_lines
from deskpulse.sources.layout import StorageLayout
from deskpulse.sql import load_sql_definition
from deskpulse.streaming.csv_files import (
    CsvDashboard,
    CsvLoader,
    stream_csv_dashboard,
    stream_csv_files,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    read_stored_rows,
    write_tables,
)

# Synthetic edge cases, including malformed lines and timestamps.
EDGE_CASE_TIMESTAMPS = [
    "2023-12-18",
    "2023-12-18 09:24:11.801",
    "2023-12-18T09:24:11.123456789Z",
    "2023-12-18T11:24:11+02:00",
    "2023-12-18 11:24:11.5-05:30",
    "2024-02-29",
    "2023-02-29",
    "2023-12-18 24:00:00",
    "2023-12-18 09:61:00",
    "0000-00-00 00:00:00",
    "1500-06-01",
    "9999-12-31 23:59:59",
    "19/12/2023 10:15",
    "2023-12-18 soon",
    "NULL",
    "now",
    '"2023-12-18"',
    '""',
]
EDGE_CASE_INTERACTION_LINES = [
    f"t{i},a1,c1,{ts},{ts},Billing,Resolved"
    for i, ts in enumerate(EDGE_CASE_TIMESTAMPS)
] + [
    "interaction_id,agent_id,customer_id,start_time,end_time,issue_type,resolution",
    "",
    "   ",
    ",",
    ",,,,,,",
    "#not a comment,a1,,,,,",
    "alone",
    "i1;a1;c1;2023-12-18;2023-12-18;Billing;Resolved",
    "i2,a1,c1,,,Billing,Resolved,",
    'i3,a1,c1,,,Billing,"Resolved",',
    "i4,a1,c1,,,Billing,Resolved,web,2",
    'i5,"",c1,,,"Returns, Exchanges","said \\"no\\", twice"',
    'i6,a2,c1,,,Billing,"broken, over',
    'two lines"',
    'i7,a2,"never closed,,,Billing,Resolved',
    'i8, a1 ,5" disk,,,say "a" and "b",NULL',
    'i9,a1,back\\slash,,,"C:\\temp",ends\\',
    'i10,a1,c1,,,Billing,"',
    'i11,a1,c1,,,"\\"quoted\\"","open \\"and\\" ',
    'i12,a1,c1,,,Billing,"ends in \\"one\\"',
    'i13,a1," ",,, ,' + '"' + "long, " * 3000 + '"',
    "i14,a1,c1,,,返品,Résolu\u00a0",
    "i14,a1,c1,,,返品,Résolu\u00a0",
    '"',
    '""',
    'i15,a1,c1,,,Billing,"\\""',
    'i16,a1,c1,,,Billing,"ends in a comma,"',
    'i17,a1,c1,,,"' + "long, " * 3000 + '","',
    "\t",
    'i18,a1,c1,,,Billing,"x\ry"',
    "i19,a1,c\r1,,,Billing,ends in a carriage return\r",
    'i20,a1,c1,2023-12-18,,"Returns, \\"Exchanges\\"",Resolved' + ",x" * 100_000,
    "," * 100_000,
]
EDGE_CASE_ROSTER_LINES = [
    "agent_id,name,team,hire_date",
    "supervisor_id,name,team,hire_date",
    'a1,"Doe, Jo",02,2020-01-01',
    "a2,,2,2020-02-30",
    ",Nobody,02,",
    "a3,Short",
    "a4,Wide,02,2020-01-01" + "," * 100_000,
    " ",
]


def split_fields(line: str) -> list[str | None]:
    fields, position = [], 0
    while position <= len(line):
        quoted_text = ""
        if line.startswith('"', position):
            position += 1
            while position < len(line) and line[position] != '"':
                position += line.startswith('\\"', position)
                quoted_text += line[position]
                position += 1
            position = min(position + 1, len(line))
        unquoted_text = re.compile("[^,]*").match(line, position)[0]
        fields.append(quoted_text + unquoted_text or None)
        position += len(unquoted_text) + 1
    return fields


def parse_expected_timestamp(text: str | None) -> datetime | None:
    if text and re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d\S*)?", text
    ):
        try:
            ts = datetime.fromisoformat(text)
        except ValueError:
            return None
        return ts if ts.tzinfo else ts.replace(tzinfo=UTC)
    return None


def parse_line(line: str, export: str) -> tuple:
    fields = split_fields(line) + [None] * len(EXPORTS[export])
    return tuple(
        parse_expected_timestamp(text) if column.dataType == TIMESTAMP else text
        for column, text in zip(EXPORTS[export], fields)
    )


def get_rejection_reason(line: str, export: str) -> str | None:
    fields = split_fields(line)
    row = parse_line(line, export)
    violations = {
        "header": line == ",".join(EXPORTS[export].names),
        "field_count": len(fields) != len(row),
        "bad_time": any(
            text is not None and value is None for text, value in zip(fields, row)
        ),
        "missing_id": None in row[: len(MANDATORY_IDS[export])],
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )


def read_non_blank_lines(data_dir: str, export: str) -> list[tuple]:
    return [
        row for row in read_stored_rows(data_dir, f"{export}_csv") if row[2].strip(" ")
    ]


def expected_rows(data_dir: str, export: str) -> list[tuple]:
    return [
        parse_line(line, export)
        for _, _, line in read_non_blank_lines(data_dir, export)
    ]


@pytest.fixture(scope="module")
def malformed_dir(tmp_path_factory) -> str:
    file_names = [
        "plain.csv",
        "a b+c%20.csv",
        "_hidden/é=1.csv",
        "",
        "x._COPYING_",
        "long" * 63,
    ]

    def build_line_records(lines: list[str]) -> list[tuple]:
        return [
            (file_names[i % len(file_names)], i + 1, line)
            for i, line in enumerate(lines)
        ]

    return write_tables(
        tmp_path_factory.mktemp("malformed"),
        interactions_csv=build_line_records(EDGE_CASE_INTERACTION_LINES),
        agents_csv=build_line_records(EDGE_CASE_ROSTER_LINES),
        supervisors_csv=build_line_records(EDGE_CASE_ROSTER_LINES),
    )


@pytest.fixture(params=["sample_dir", "malformed_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_ingests_every_non_blank_interaction_line(spark, data_dir):
    assert_same_rows(
        ingest_interactions_csv(spark, data_dir),
        expected_rows(data_dir, "interactions"),
    )


def test_rosters_are_written_to_separate_tables_with_own_schemas(
    spark, data_dir, tmp_path
):
    expected = [
        (export, *row)
        for export in ("agents", "supervisors")
        for row in expected_rows(data_dir, export)
    ]
    ingest_rosters_csv(spark, data_dir, str(tmp_path))
    assert_same_rows(ingest_rosters_csv(spark, data_dir, str(tmp_path)), expected)
    assert (
        spark.read.parquet(StorageLayout(str(tmp_path)).stored("supervisors")).columns
        == SUPERVISORS.names
    )


def test_each_non_blank_line_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    rejected = []
    quarantined_df = quarantine_csv_lines(spark, data_dir, str(tmp_path))
    for export in EXPORTS:
        lines = read_non_blank_lines(data_dir, export)
        classified = [
            (export, name, line_no, get_rejection_reason(line, export), line)
            for name, line_no, line in lines
        ]
        rejected += [row for row in classified if row[3]]
        accepted = [parse_line(row[4], export) for row in classified if not row[3]]
        assert_same_rows(
            spark.read.parquet(StorageLayout(str(tmp_path)).stored(export)), accepted
        )
    assert_same_rows(quarantined_df, rejected)


def test_batch_and_streaming_outputs_match_reference_sql(spark, data_dir, tmp_path):
    parsed_dir = write_tables(
        tmp_path / "parsed",
        **{export: expected_rows(data_dir, export) for export in EXPORTS},
    )
    layout = StorageLayout(f"{tmp_path}/base")
    dashboard_df = csv_to_dashboard_batch(spark, data_dir, layout.base)

    teams = {
        agent: team
        for agent, _, team, _ in collect_rows(
            run_sql(load_sql_definition("store_clean_agents"), parsed_dir)
        )
    }
    metrics = collect_rows(run_sql(load_sql_definition("agent_dashboard"), parsed_dir))
    assert_same_rows(
        dashboard_df, [(agent, teams.get(agent), *rest) for agent, *rest in metrics]
    )
    assert_same_rows(stream_csv_dashboard(spark, data_dir), dashboard_df)
    for path, schema, query_name in [
        (
            layout.enriched_interactions,
            ENRICHED_INTERACTIONS,
            "store_enriched_interactions",
        ),
        (layout.clean_agents, AGENTS, "store_clean_agents"),
        (layout.clean_supervisors, SUPERVISORS, "store_clean_supervisors"),
    ]:
        assert_same_rows(
            read_by_team(spark, path, schema),
            run_sql(load_sql_definition(query_name), parsed_dir),
        )


def test_stream_ingests_each_file_exactly_once(spark, data_dir):
    rows_by_file = defaultdict(list)
    for name, _, line in read_non_blank_lines(data_dir, "interactions"):
        rows_by_file[name].append(parse_line(line, "interactions"))

    def summarize_file(name: str, rows: list[tuple]) -> tuple:
        start_times = [row[3] for row in rows if row[3]]
        num_with_ids = sum(None not in row[:2] for row in rows)
        return (
            name,
            len(rows),
            num_with_ids,
            min(start_times, default=None),
            max(start_times, default=None),
        )

    assert_same_rows(
        stream_csv_files(spark, data_dir),
        [summarize_file(*item) for item in rows_by_file.items()],
    )


def test_loader_ingests_only_new_files_after_restart(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("first day+1%.csv", "second.csv"):
        (landing_dir / name).write_bytes(b"i1,a1\r\ni1,a1\r\n")
        CsvLoader(spark, f"{tmp_path}/job").catch_up(str(landing_dir))
    loaded_df = spark.sql("SELECT file_name, agent_id FROM loaded_interactions")
    assert_same_rows(loaded_df, [("first day+1%.csv", "a1"), ("second.csv", "a1")] * 2)


def test_streaming_dashboard_retracts_row_when_lower_sorting_duplicate_arrives(
    spark, awkward_dir, tmp_path
):
    # CSV does not distinguish empty strings from nulls.
    rows = [
        tuple(cell or None for cell in row)
        for row in read_stored_rows(awkward_dir, "interactions")
    ]
    lines = [",".join(str(cell or "") for cell in row) + "\n" for row in rows]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for part in range(3):
        (landing_dir / f"{part}.csv").write_text(
            "".join(lines[part::3]), encoding="utf-8"
        )
        job = CsvDashboard(
            spark, f"{tmp_path}/job", Dataset(spark, awkward_dir).agents()
        )
        job.catch_up(str(landing_dir))
    expected = run_sql(
        load_sql_definition("agent_dashboard"),
        write_tables(tmp_path / "parsed", interactions=rows),
    )
    assert_same_rows(job.read().drop("team"), expected)


def write_exports(base_dir: Path, team: str) -> None:
    (base_dir / "interactions.csv").write_text(
        "i1,a1,c1,2024-01-01 10:00:00,2024-01-01 10:03:00,Billing,Resolved\n"
    )
    (base_dir / "agents.csv").write_text(f"a1,Ann,{team},2020-01-01\n")
    (base_dir / "supervisors.csv").write_text(f"s1,Sam,{team},2019-01-01\n")


def test_batch_fails_on_missing_export_and_overwrites_outputs_on_rerun(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_batch(spark, str(tmp_path))
    write_exports(tmp_path, team="old")
    run_batch(spark, str(tmp_path))
    write_exports(tmp_path, team="new")
    assert collect_rows(run_batch(spark, str(tmp_path))) == [
        ("a1", "new", 1, 3.0, 1, 1, 1.0)
    ]
    assert [path.name for path in tmp_path.rglob("team=*")] == ["team=new"] * 4


def test_invalid_export_leaves_curated_tables_unchanged(spark, tmp_path):
    write_exports(tmp_path, team="old")
    run_batch(spark, str(tmp_path), least_complete_pct=100)
    write_exports(tmp_path, team="new")
    # Synthetic failure cases: an empty export and one with the wrong delimiter.
    for invalid_csv in ("", "i1;a1;c1;;;Billing;Resolved\n"):
        (tmp_path / "interactions.csv").write_text(invalid_csv)
        with pytest.raises(IncompleteExportError, match="Only 0 of"):
            run_batch(spark, str(tmp_path), least_complete_pct=90)
    assert [path.name for path in tmp_path.rglob("team=*")] == ["team=old"] * 4


def test_parsing_is_independent_of_first_field_length(spark, tmp_path):
    lines = [
        padding + line
        for line in EDGE_CASE_INTERACTION_LINES
        if line.startswith("i")
        for padding in ("", "x" * 30_000)
    ]
    data_dir = write_tables(
        tmp_path,
        interactions_csv=[
            ("one.csv", *numbered_line) for numbered_line in enumerate(lines)
        ],
    )
    assert_same_rows(
        ingest_interactions_csv(spark, data_dir),
        expected_rows(data_dir, "interactions"),
    )
    reasons = [
        (line_no, reason)
        for line_no, line in enumerate(lines)
        if (reason := get_rejection_reason(line, "interactions"))
    ]
    assert_same_rows(
        quarantine_csv_lines(spark, data_dir).select("line_no", "reason"), reasons
    )


def test_reads_gzipped_export_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "agents.csv.gz").write_bytes(
        gzip.compress("\ufeffa1,Zoë,02,\r\n".encode())
    )
    assert collect_rows(read_csv(spark, str(tmp_path), AGENTS)) == [
        ("a1", "Zoë", "02", None)
    ]


def test_header_is_read_as_data_unless_header_option_is_set(spark, tmp_path):
    path = tmp_path / "agents.csv"
    path.write_text("agent_id,name,team,hire_date\na1,Ann,02,\n")
    agent_row = ("a1", "Ann", "02", None)
    assert collect_rows(read_csv(spark, str(path), AGENTS)) == [
        ("agent_id", "name", "team", None),
        agent_row,
    ]
    assert collect_rows(read_csv(spark, str(path), AGENTS, header=True)) == [agent_row]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2000)]
    for name in ("a b.csv", "c.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [
            (name, *line)
            for name in ("a b.csv", "c.csv")
            for line in enumerate(lines, 1)
        ],
    )
