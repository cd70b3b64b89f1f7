"""Test dashboard business rules on a dataset small enough to verify by hand."""

import pytest

from deskpulse import Dataset
from deskpulse.jobs.batch import build_dashboard_from_enriched
from deskpulse.jobs.curate import read_agent_history, read_agent_interactions
from deskpulse.jobs.publish import publish_team_performance, team_supervisor_report
from deskpulse.operators.enrichment import enrich
from deskpulse.plans.agents.dashboard import agent_dashboard
from deskpulse.plans.teams.performance import team_coverage, team_details
from deskpulse.schemas import ENRICHED_INTERACTIONS, SUPERVISORS
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.workspace import temporary_scratch
from tests.support import (
    assert_same_rows,
    at,
    frame,
    interaction,
    collect_rows,
    settings,
    write_tables,
)

HIRE_DATE = at("2020-05-01")


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory) -> Dataset:
    data_dir = write_tables(
        tmp_path_factory.mktemp("desk"),
        interactions=[
            interaction("i1", "a1", seconds=1800),
            interaction("i1", "a1", seconds=1800),
            interaction("i2", "a1", seconds=630, resolution="Pending"),
            interaction(
                "i3", "a2", start=at(seconds=0.9), seconds=0.2, resolution="resolved"
            ),
            interaction("i4", "a3", seconds=None),
            interaction("i5", None),
            interaction(None, "a1"),
            interaction(
                "i6", "a2", start=at("2024-01-01 23:59"), seconds=120, resolution=None
            ),
            interaction("i7", "a4", seconds=-900),
        ],
        agents=[
            ("a1", "Ann", "t1", None),
            ("a1", "Ann", "t1", None),
            ("a2", None, "t2", None),
            ("a4", "Dee", None, None),
            (None, "Nil", "t1", None),
        ],
        supervisors=[
            ("s1", None, "t1", HIRE_DATE),
            ("s9", "Zed", "t9", None),
            ("s0", "Loose", None, None),
        ],
    )
    return Dataset(spark, data_dir)


def test_enrichment_distinguishes_null_name_from_unmatched_join_key(desk):
    enriched_df = enrich(desk.interactions(), desk.agents(), desk.supervisors())
    assert enriched_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in ENRICHED_INTERACTIONS
    ]
    assert_same_rows(
        enriched_df.select("interaction_id", *enriched_df.columns[7:]),
        [
            ("i1", "Ann", "t1", "s1", "Unknown", HIRE_DATE, 30.0, "Resolved"),
            ("i2", "Ann", "t1", "s1", "Unknown", HIRE_DATE, 10.5, "Not Resolved"),
            ("i3", "Unknown", "t2", None, None, None, 1 / 60, "Not Resolved"),
            ("i4", None, None, None, None, None, None, "Resolved"),
            ("i6", "Unknown", "t2", None, None, None, 2.0, "Not Resolved"),
            ("i7", "Dee", None, None, None, None, -15.0, "Resolved"),
        ],
    )


def test_agent_dashboard(spark, desk):
    assert_same_rows(
        agent_dashboard(spark, desk.folder),
        [
            ("a1", 2, 20.25, 1, 2, 0.5),
            ("a2", 2, 121 / 2 / 60, 0, 2, 0.0),
            ("a3", 1, None, 1, 1, 1.0),
            ("a4", 1, -15.0, 1, 1, 1.0),
        ],
    )


def test_supervisor_join_fan_out_does_not_inflate_dashboard(spark, desk):
    supervisors_df = desk.supervisors().union(
        frame(spark, [(None, "Bo", "t1", None)], SUPERVISORS)
    )
    enriched_df = enrich(desk.interactions(), desk.agents(), supervisors_df)
    assert enriched_df.count() == 8
    assert_same_rows(
        build_dashboard_from_enriched(enriched_df).drop("team"),
        agent_dashboard(spark, desk.folder),
    )


def test_team_details_keep_teams_without_a_supervisor(desk):
    assert_same_rows(
        team_details(desk.facts(), desk.agents(), desk.supervisors()),
        [
            (None, 2, -15.0, 2, 2, 1.0, None, None, None),
            ("t1", 2, 20.25, 1, 2, 0.5, "s1", "Unknown", HIRE_DATE),
            ("t2", 2, 121 / 2 / 60, 0, 2, 0.0, None, None, None),
        ],
    )


def test_coverage_never_matches_null_teams(spark, desk):
    assert_same_rows(
        team_coverage(spark, desk.folder).select(
            "team", "coverage", "supervisor_id", "num_interactions"
        ),
        [
            (None, "no_supervisor", None, 2),
            (None, "no_interactions", "s0", None),
            ("t1", "both", "s1", 2),
            ("t2", "no_supervisor", None, 2),
            ("t9", "no_interactions", "s9", None),
        ],
    )


def test_supervisor_report_excludes_teams_without_supervisor_and_registers_views(
    spark, desk
):
    assert collect_rows(team_supervisor_report(spark, desk.folder)) == [
        ("t1", "Unknown", 2, 20.25, 1, 2, 0.5)
    ]
    assert spark.sql("SELECT * FROM enriched_interactions").count() == 6
    assert spark.sql("SELECT * FROM clean_supervisors").count() == 3


def test_supervisor_report_is_sorted_by_resolution_rate_descending(spark, sample_dir):
    rates = [
        row.resolution_rate
        for row in team_supervisor_report(spark, sample_dir).collect()
    ]
    assert len(set(rates)) > 10 and rates == sorted(rates, reverse=True)


def test_publish_overwrites_existing_table(spark, desk, sample_dir, tmp_path):
    publish_team_performance(
        spark, sample_dir, str(tmp_path), table_name="published_teams"
    )
    publish_team_performance(
        spark, desk.folder, str(tmp_path), table_name="published_teams"
    )
    assert_same_rows(
        spark.sql("SELECT team, num_interactions FROM published_teams"),
        [(None, 2), ("t1", 2), ("t2", 2)],
    )


def test_published_table_persists_after_scratch_cleanup(spark, desk):
    for _ in range(2):
        spark.sql("DROP TABLE IF EXISTS lasting_teams")
        with temporary_scratch(spark):
            publish_team_performance(spark, desk.folder, table_name="lasting_teams")
    published_df = spark.table("lasting_teams")
    assert published_df.count() == 3 and all(
        "/warehouse" in path for path in published_df.inputFiles()
    )


def test_agent_lookup_prunes_partitions_and_row_groups(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        interactions=[interaction(f"i{i}", f"a{i % 100}") for i in range(10_000)],
        agents=[(f"a{i}", None, "t1", None) for i in range(99)],
        supervisors=[("s1", "Sam", "t1", None), ("s2", "Sue", "t1", None)],
    )
    with settings(
        spark, {"parquet.block.size": "4096", "spark.sql.adaptive.enabled": "false"}
    ):
        history_df = read_agent_interactions(spark, data_dir, str(tmp_path), "a42")
        assert [row[1:4] for row in history_df.collect()] == [
            ("a42", "Unknown", "t1")
        ] * 100
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 200 <= scan.metrics().apply("numOutputRows").value() < 2000
    assert scan.metrics().apply("numPartitions").value() == 1
    assert {
        row[2:4]
        for row in read_agent_history(
            spark, StorageLayout(str(tmp_path)), "a99"
        ).collect()
    } == {(None, None)}
