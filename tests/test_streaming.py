"""Streaming job tests covering arbitrary batch boundaries, out-of-order files, crashes and restarts."""

import threading
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from deskpulse import Dataset
from deskpulse.jobs.curate import store_enriched_interactions
from deskpulse.schemas import AGENTS, FEED, INTERACTIONS, SUPERVISORS
from deskpulse.sources.replay import land_rows
from deskpulse.sql import load_sql_definition
from deskpulse.streaming.agent_dashboard import LiveAgentDashboard
from deskpulse.streaming.alerts import ResolutionAlerts, UnclosedAlerts
from deskpulse.streaming.customers import LiveRepeatContacts, LiveSessions
from deskpulse.streaming.enrichment import EnrichedDashboard, LiveEnrichment
from deskpulse.streaming.integrity import BatchIntegrity
from deskpulse.streaming.live import LiveJob, stop_after_refresh
from deskpulse.streaming.monitoring import (
    MetricsRecorder,
    MonitoredDashboard,
    stream_service_metrics,
)
from deskpulse.streaming.team_dashboards import LiveHourlyMetrics, LiveTeamDashboard
from tests.support import (
    LARGE_INPUT_SETTINGS,
    to_arrow_table,
    assert_same_rows,
    at,
    delivery,
    frame,
    interaction,
    collect_rows,
    run_sql,
    settings,
    read_stored_rows,
    write_tables,
)

FEED_JOBS: dict[str, Callable[[Dataset, str], LiveJob]] = {
    "stream_enrich_feed": lambda data, folder: LiveEnrichment(
        data.spark, folder, data.agents(), data.supervisors()
    ),
    "stream_supervisor_dashboard": lambda data, folder: LiveTeamDashboard(
        data.spark, folder, data.agents()
    ),
    "stream_hourly_team_metrics": lambda data, folder: LiveHourlyMetrics(
        data.spark, folder, data.agents()
    ),
    "stream_batch_integrity": lambda data, folder: BatchIntegrity(
        data.spark, folder, data.raw("agents")
    ),
    "stream_resolution_alerts": lambda data, folder: ResolutionAlerts(
        data.spark, folder
    ),
    "stream_unclosed_interactions": lambda data, folder: UnclosedAlerts(
        data.spark, folder
    ),
    "stream_customer_sessions": lambda data, folder: LiveSessions(data.spark, folder),
    "stream_repeat_contacts": lambda data, folder: LiveRepeatContacts(
        data.spark, folder
    ),
}


class LandingFolder:
    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder, self.files = folder, 0

    def add(self, rows: list[tuple], schema=FEED) -> str:
        """Write a Parquet file atomically by renaming a hidden file, and return the folder path."""
        self.files += 1
        temp_path = self.folder / f".{self.files}"
        pq.write_table(to_arrow_table(rows, schema), temp_path)
        temp_path.rename(self.folder / f"{self.files}.parquet")
        return str(self.folder)


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/job"


def crash_before_commit(job: LiveJob, landing_dir: str) -> None:
    """Fail after writing a micro-batch but before Spark commits it, so that the next run replays it."""
    original_refresh = job.refresh

    def refresh_and_crash(batch_df, batch_id):
        original_refresh(batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    job.refresh = refresh_and_crash
    with pytest.raises(StreamingQueryException, match="crash made up"):
        job.catch_up(landing_dir)


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "report", ["stream_customer_sessions", "stream_repeat_contacts"]
)
@pytest.mark.parametrize("is_huge", [False, True])
def test_files_in_arrival_order_are_merged_incrementally(
    spark, awkward_dir, tmp_path, report, is_huge
):
    landing = LandingFolder(tmp_path / f"{report}-{is_huge}-landing")
    folder = f"{tmp_path}/{report}-{is_huge}"
    feed = sorted(
        read_stored_rows(awkward_dir, "interaction_feed"),
        key=lambda row: (row[2], row[0]),
    )
    with settings(spark, LARGE_INPUT_SETTINGS if is_huge else {}):
        job = FEED_JOBS[report](Dataset(spark, awkward_dir), folder)
        for start in range(0, len(feed), 210):
            job.catch_up(landing.add(feed[start : start + 210]))
        assert_same_rows(job.read(), run_sql(load_sql_definition(report), awkward_dir))


def test_agent_dashboard_handles_crash_and_arbitrary_batch_boundaries(
    spark, awkward_dir, landing, folder
):
    rows = collect_rows(Dataset(spark, awkward_dir).interactions())
    crash_before_commit(
        LiveAgentDashboard(spark, folder), landing.add(rows[0::3], INTERACTIONS)
    )
    landing.add(rows[1::3], INTERACTIONS)
    query = LiveAgentDashboard(spark, folder).catch_up(
        landing.add(rows[2::3], INTERACTIONS), files_per_refresh=1
    )
    assert query.lastProgress.batchId == 2
    assert_same_rows(
        spark.table("agent_dashboard"),
        run_sql(load_sql_definition("agent_dashboard"), awkward_dir),
    )


def test_running_dashboard_can_be_queried_by_name(spark, landing, folder):
    def query_dashboard() -> list[tuple]:
        return collect_rows(
            spark.sql("SELECT agent_id, num_interactions FROM wallboard")
        )

    original_conf = spark.conf.getAll
    query = LiveAgentDashboard(spark, folder, name="wallboard").start(
        str(landing.folder), refresh_seconds=0.3
    )
    try:
        assert query_dashboard() == [] and spark.conf.getAll == original_conf
        for count in (1, 2):
            landing.add([interaction(f"i{count}")], INTERACTIONS)
            wait_until(lambda: query_dashboard() == [("a1", count)])
        assert query.isActive
    finally:
        query.stop()


def test_graceful_stop_waits_for_in_flight_refresh(spark, landing, folder):
    job = LiveAgentDashboard(spark, folder)
    refresh_started = threading.Event()
    original_refresh = job.refresh

    def signal_and_refresh(batch_df, batch_id):
        refresh_started.set()
        original_refresh(batch_df, batch_id)

    job.refresh = signal_and_refresh
    query = job.start(landing.add([interaction("i1")], INTERACTIONS))
    wait_until(refresh_started.is_set)
    stop_after_refresh(query)
    assert not query.isActive and query.lastProgress.numInputRows == 1
    assert collect_rows(job.read()) == [("a1", 1, 1.0, 1, 1, 1.0)]


def test_correction_retracts_interaction_from_original_team(spark, landing, folder):
    def create_job(first_agent_team: str) -> LiveTeamDashboard:
        agents_df = frame(
            spark, [("a1", "", first_agent_team, None), ("a2", "", "t2", None)], AGENTS
        )
        return LiveTeamDashboard(spark, folder, agents_df)

    create_job("t1").catch_up(landing.add([delivery(1, interaction("i1", "a1"))]))
    create_job("moved").catch_up(
        landing.add(
            [delivery(2, interaction("i1", "a2", seconds=None, resolution=None))]
        )
    )
    assert collect_rows(spark.table("supervisor_dashboard")) == [
        ("t2", 1, None, 0, 1, 0.0)
    ]


def test_repeated_redelivery_does_not_grow_state_or_journal(spark, landing, folder):
    for i in range(40):
        landing_dir = landing.add(
            [delivery(i, interaction("hot", f"a{i}", resolution="note " * 999))]
        )
    job = MonitoredDashboard(spark, folder)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        job.catch_up(landing_dir, files_per_refresh=1)
    state_dfs = (
        spark.read.load(f"{folder}/checkpoint", "statestore", batchId=batch_id)
        for batch_id in (10, 39)
    )
    early_state_df, final_state_df = (
        state_df.select(F.to_json("value")) for state_df in state_dfs
    )
    assert (
        len(str(collect_rows(final_state_df)))
        == len(str(collect_rows(early_state_df)))
        < 200
    )
    assert (
        job.journal.read().count() == 1
        and len(list(Path(folder).glob("journal/*/*/*.parquet"))) == 2
    )
    assert collect_rows(job.read()) == [("a39", 1, 1.0, 0, 1, 0.0)]


def test_clock_jumps_and_duplicate_files_do_not_affect_results(spark, landing, folder):
    for minute, delivery_number in [
        (50, 1),
        (90, 3),
        (20, 2),
        (70, 4),
        (10, 4),
        (10, 5),
    ]:
        job = MonitoredDashboard(spark, folder)
        job.open_shelf = lambda: F.lit(minute).cast("long")
        job.catch_up(
            landing.add(
                [delivery(delivery_number, interaction("i1", f"a{delivery_number}"))]
            )
        )
    assert (
        collect_rows(job.read()) == [("a5", 1, 1.0, 1, 1, 1.0)]
        and job.journal.read().count() == 1
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "report", ["stream_customer_sessions", "stream_repeat_contacts"]
)
def test_incremental_load_prunes_unrelated_day_partitions_even_for_retractions(
    spark, tmp_path, report
):
    landing = LandingFolder(tmp_path / f"{report}-landing")
    folder = tmp_path / report
    history = [
        delivery(100 + n, interaction(f"i{n}", start=at(days=n))) for n in range(90)
    ]
    history += [
        delivery(200 + n, interaction(f"long{n}", "a2", "c2", at(days=43, hours=n / 2)))
        for n in range(200)
    ]
    new_rows = [delivery(1, interaction("long100", "a3", "c1", at(days=45, hours=2)))]
    data = Dataset(
        spark,
        write_tables(tmp_path / f"{report}-data", interaction_feed=history + new_rows),
    )
    FEED_JOBS[report](data, str(folder)).catch_up(landing.add(history))

    changed_day = (at(days=45) - at("1970-01-01")).days
    files = folder.glob("*/*/day=*/*.parquet")
    unrelated_files = {
        file: file.read_bytes()
        for file in files
        if abs(int(file.parent.name[4:]) - changed_day) > 1
    }
    for file, content in unrelated_files.items():
        # Corrupt the file so that the job fails if it reads it.
        file.write_bytes(bytes(len(content)))
    job = FEED_JOBS[report](data, str(folder))
    job.catch_up(landing.add(new_rows))
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert len(unrelated_files) > 170
    assert_same_rows(job.read(), run_sql(load_sql_definition(report), data.folder))


def test_dashboard_on_curated_table_matches_batch_dashboard(
    spark, awkward_dir, tmp_path, folder
):
    curated_df = store_enriched_interactions(spark, awkward_dir, str(tmp_path))
    job = EnrichedDashboard(spark, folder)
    job.catch_up(f"{tmp_path}/curated/interactions", files_per_refresh=9)
    assert curated_df.count() > curated_df.select("interaction_id").distinct().count()
    assert_same_rows(
        job.read().drop("team"),
        run_sql(load_sql_definition("agent_dashboard"), awkward_dir),
    )


def test_large_backlog_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, folder
):
    rows = [interaction(f"i{i}", start=at(hours=i)) for i in range(3000)]
    data = Dataset(spark, write_tables(tmp_path / "data", interactions=rows))
    job = LiveEnrichment(spark, folder, data.agents(), data.supervisors())
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark, single_partition_conf | {"spark.deskpulse.taskBytes": "20000"}
    ):
        land_rows(data.interactions(), f"{tmp_path}/backlog")
        job.catch_up(f"{tmp_path}/backlog")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("backlog/*.parquet")
    ]
    state_counts_df = (
        spark.read.load(f"{folder}/checkpoint", "statestore")
        .groupBy("partition_id")
        .count()
    )
    for row_counts in (
        rows_per_file,
        [row["count"] for row in state_counts_df.collect()],
    ):
        assert sum(row_counts) == len(rows) and max(row_counts) < len(rows) / 2
    assert job.read().count() == len(rows)


def test_running_dashboard_consumes_enrichment_stream_output(spark, landing, folder):
    agents_df = frame(spark, [("a1", "Ann", "02", None)], AGENTS)
    supervisors_df = frame(
        spark, [("s1", "Sam", "02", None), ("s2", "Sue", "02", None)], SUPERVISORS
    )
    enrichment = LiveEnrichment(
        spark, f"{folder}/enrichment", agents_df, supervisors_df
    )
    enrichment.catch_up(landing.add([interaction("stored")], INTERACTIONS))
    dashboard = EnrichedDashboard(spark, f"{folder}/dashboard")
    queries = [
        enrichment.start(str(landing.folder), 0.3),
        dashboard.start(enrichment.table.rows_path, 0.3),
    ]
    try:
        assert not spark.catalog.tableExists(enrichment.name)
        landing.add(
            [
                delivery(8, interaction("stored", "a2")),
                delivery(9, interaction("new", resolution=None)),
            ]
        )
        wait_until(
            lambda: collect_rows(spark.table(dashboard.name))
            == [("a1", "02", 2, 1.0, 1, 2, 0.5)]
        )
        landing.add([delivery(1, interaction("new"))])
        wait_until(
            lambda: collect_rows(spark.table(dashboard.name))
            == [("a1", "02", 2, 1.0, 2, 2, 1.0)]
        )
    finally:
        for query in queries:
            query.stop()


def test_late_and_open_interactions_are_quarantined(spark, landing, folder):
    job = LiveHourlyMetrics(spark, folder, frame(spark, [], AGENTS))
    deliveries = [
        delivery(1, interaction("just in time"), at(hours=2, seconds=60)),
        delivery(2, interaction("late"), at(hours=2, seconds=60.000001)),
        delivery(3, interaction("open", seconds=None)),
    ]
    job.catch_up(landing.add(deliveries))
    assert collect_rows(job.read()) == [(None, at(), 1, 1.0, 1.0)]
    assert_same_rows(
        job.set_aside.read().select("interaction_id"), [("late",), ("open",)]
    )


def test_alert_is_retracted_when_late_data_raises_resolution_rate(
    spark, landing, folder
):
    job = ResolutionAlerts(spark, folder)
    outcomes = ["Pending"] * 3 + ["Resolved"] * 2
    job.catch_up(
        landing.add(
            [
                delivery(n, interaction(f"i{n}", resolution=label))
                for n, label in enumerate(outcomes)
            ]
        )
    )
    assert_same_rows(
        job.read(),
        [("Billing", at(hours=-hours_back), 5, 0.4) for hours_back in range(6)],
    )
    job.catch_up(landing.add([delivery(9, interaction("i9"), at("2024-06-01"))]))
    assert collect_rows(job.read()) == []


def test_any_delivery_advances_feed_time_past_alert_deadline(spark, landing, folder):
    job = UnclosedAlerts(spark, folder)
    job.catch_up(
        landing.add(
            [
                delivery(0, interaction("open", seconds=None)),
                delivery(30, interaction("other")),
            ]
        )
    )
    assert collect_rows(job.read()) == []
    job.catch_up(landing.add([delivery(31, interaction(None))]))
    assert collect_rows(job.read()) == [("open", "a1", at(), at(minutes=30))]


def test_late_contact_merges_two_sessions(spark, landing, folder):
    job = LiveSessions(spark, folder)
    job.catch_up(
        landing.add(
            [
                delivery(1, interaction("i1")),
                delivery(2, interaction("i2", start=at(hours=1))),
            ]
        )
    )
    assert job.read().count() == 2
    job.catch_up(
        landing.add(
            [delivery(3, interaction("i3", start=at(minutes=30), resolution=None))]
        )
    )
    assert collect_rows(job.read()) == [("c1", at(), at(hours=1), 3, 2)]


@pytest.mark.parametrize("day", ["2024-01-01", "0001-01-03"])
def test_repeat_contact_is_flagged_when_resolution_arrives_out_of_order(
    spark, landing, folder, day
):
    job = LiveRepeatContacts(spark, folder)
    job.catch_up(
        landing.add(
            [delivery(1, interaction("back", start=at(day, days=1), resolution=None))]
        )
    )
    job.catch_up(landing.add([delivery(2, interaction("fixed", "a7", start=at(day)))]))
    assert collect_rows(job.read()) == [
        ("back", "c1", "Billing", at(day, days=1), "fixed", "a7")
    ]


def test_service_metrics_account_for_every_delivery(spark, awkward_dir):
    start_time = time.time()
    refreshes = (
        stream_service_metrics(spark, awkward_dir, refreshes=9)
        .orderBy("refresh_no")
        .collect()
    )
    feed = read_stored_rows(awkward_dir, "interaction_feed")
    valid_ids = [row[3] for row in feed if None not in row[3:5]]

    assert [refresh.refresh_no for refresh in refreshes] == list(range(9))
    assert sum(refresh.records for refresh in refreshes) == len(feed)
    assert sum(
        refresh.records * refresh.complete_pct / 100 for refresh in refreshes
    ) == pytest.approx(len(valid_ids))
    assert refreshes[-1].state_rows == len(set(valid_ids))
    for batch_id, refresh in enumerate(refreshes, -2):
        batch = [(row[2], row[7]) for row in feed if row[1] == batch_id]
        lag = max(batch, key=lambda row: row[0])[0] - max(
            end for arrival, end in batch if end and end <= arrival
        )
        assert refresh.feed_lag_seconds == pytest.approx(lag.total_seconds(), abs=0.001)
        assert refresh.records_per_second == pytest.approx(
            refresh.records / refresh.processing_seconds
        )
        assert (
            0
            < refresh.processing_seconds
            <= refresh.latency_seconds
            <= time.time() - start_time + 1
        )
        assert start_time < refresh.refreshed_at.timestamp() < time.time()
        assert (
            0
            < refresh.freshness_seconds - refresh.feed_lag_seconds
            < refresh.latency_seconds + 0.001
        )


def test_agent_dashboard_records_latency_and_freshness(spark, landing, folder):
    job = LiveAgentDashboard(spark, folder)
    start_time = time.time()
    with MetricsRecorder(job) as recorder:
        job.catch_up(landing.add([interaction("i1")], INTERACTIONS))
    (refresh,) = recorder.table.read().collect()
    assert (
        0
        < refresh.freshness_seconds
        == refresh.latency_seconds
        < time.time() - start_time + 1
    )


def test_dashboard_records_metrics_while_running(spark, landing, folder):
    job = MonitoredDashboard(spark, folder)
    landing_dir = landing.add(
        [delivery(1, interaction("i1")), delivery(2, interaction(None))]
    )
    with MetricsRecorder(job) as recorder:
        query = job.start(landing_dir, refresh_seconds=0.3)
        try:
            wait_until(lambda: not recorder.table.read().isEmpty())
        finally:
            query.stop()
    assert collect_rows(recorder.table.read().select("records", "complete_pct")) == [
        (2, 50.0)
    ]
    assert collect_rows(job.read()) == [("a1", 1, 1.0, 1, 1, 1.0)]
