"""Command line for the batch job, the reports, the merges and the live jobs."""

import argparse
import inspect
import logging
import signal
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from deskpulse.catalog import get_all_queries
from deskpulse.dataset import Dataset
from deskpulse.jobs.batch import run_batch
from deskpulse.jobs.corrections import (
    InteractionStore,
    refresh_daily_totals,
    refresh_dashboard,
)
from deskpulse.jobs.publish import build_supervisor_report
from deskpulse.jobs.quarantine import load_with_quarantine
from deskpulse.plans.teams.performance import DISPLAY_ROW_LIMIT
from deskpulse.schemas import EXPORTS, FEED
from deskpulse.session import (
    SHUFFLE_PARTITIONS,
    build_session,
    estimate_partition_count,
    configure_shuffle_partitions,
)
from deskpulse.sources.exports import read_lines
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import PARQUET, read_table
from deskpulse.sources.workspace import temporary_scratch
from deskpulse.streaming.agent_dashboard import LiveAgentDashboard
from deskpulse.streaming.alerts import ResolutionAlerts, UnclosedAlerts
from deskpulse.streaming.csv_files import CsvDashboard, CsvLoader
from deskpulse.streaming.customers import LiveRepeatContacts, LiveSessions
from deskpulse.streaming.enrichment import EnrichedDashboard, LiveEnrichment
from deskpulse.streaming.integrity import BatchIntegrity
from deskpulse.streaming.live import REFRESH_SECONDS, LiveJob, stop_after_refresh
from deskpulse.streaming.monitoring import MetricsRecorder, MonitoredDashboard
from deskpulse.streaming.team_dashboards import LiveHourlyMetrics, LiveTeamDashboard

_LARGE_TABLES = ("interactions", "interaction_feed", "interactions_csv")

# Maps each streaming job's name to its class and the loaders for the cleaned rosters it requires.
_LIVE_JOBS: dict[str, tuple[type[LiveJob], list[Callable[[Dataset], DataFrame]]]] = {
    "agent-dashboard": (LiveAgentDashboard, []),
    "monitored-dashboard": (MonitoredDashboard, []),
    "supervisor-dashboard": (LiveTeamDashboard, [Dataset.agents]),
    "hourly-metrics": (LiveHourlyMetrics, [Dataset.agents]),
    "csv-dashboard": (CsvDashboard, [Dataset.agents]),
    "load-csv": (CsvLoader, []),
    "enrich": (LiveEnrichment, [Dataset.agents, Dataset.supervisors]),
    "enriched-dashboard": (EnrichedDashboard, []),
    "integrity": (BatchIntegrity, [Dataset.agents]),
    "resolution-alerts": (ResolutionAlerts, []),
    "unclosed-alerts": (UnclosedAlerts, []),
    "sessions": (LiveSessions, []),
    "repeat-contacts": (LiveRepeatContacts, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("deskpulse").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(
        f"deskpulse {args.command}", args.master
    )
    with temporary_scratch(spark):
        args.run(spark, args)


def _run_batch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    configure_shuffle_partitions(
        spark, map(StorageLayout(args.base_dir, args.exports_dir).csv, EXPORTS)
    )
    _show(
        run_batch(
            spark,
            args.base_dir,
            args.header,
            args.format,
            args.exports_dir,
            args.least_complete_pct,
        ),
        args,
    )


def _run_quarantine_command(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = StorageLayout(args.base_dir, args.exports_dir)
    rejected = load_with_quarantine(
        spark,
        {export: read_lines(spark, layout.csv(export)) for export in EXPORTS},
        layout,
    )
    _show(
        rejected.groupBy("dataset", "reason").count().orderBy("dataset", "reason"), args
    )


def _run_supervisors_command(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(
        build_supervisor_report(spark, StorageLayout(args.base_dir), args.format), args
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    if writes_tables != bool(args.output_dir):
        raise SystemExit(
            f"{args.name} {'needs' if writes_tables else 'takes no'} --output-dir"
        )
    configure_shuffle_partitions(
        spark, map(StorageLayout(args.data_dir).stored, _LARGE_TABLES)
    )
    result = (
        query(spark, args.data_dir, args.output_dir)
        if writes_tables
        else query(spark, args.data_dir)
    )
    if args.save:
        result.write.parquet(args.save)
        result = read_table(spark, args.save, result.schema)
    _show(result, args)


def _run_merge_command(spark: SparkSession, args: argparse.Namespace) -> None:
    initial_paths = (
        [StorageLayout(args.start_from).stored("interactions")]
        if args.start_from
        else []
    )
    configure_shuffle_partitions(
        spark, [args.store_dir, args.deliveries, *initial_paths]
    )
    store = InteractionStore(spark, args.store_dir)
    if args.start_from:
        store.create(Dataset(spark, args.start_from).interactions())
    store.merge(read_table(spark, args.deliveries, FEED))
    refresh_daily_totals(store)
    _show(refresh_dashboard(store), args)


def _run_live_command(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, roster_loaders = _LIVE_JOBS[args.job]
    if roster_loaders and not args.rosters:
        raise SystemExit(f"{args.job} needs --rosters")
    if args.expected_gb:
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            estimate_partition_count(spark, int(args.expected_gb * 2**30)),
        )
    job = job_class(
        spark,
        args.job_dir,
        *(loader(Dataset(spark, args.rosters)) for loader in roster_loaders),
    )
    with (
        MetricsRecorder(job)
        if args.record_metrics or job_class is MonitoredDashboard
        else nullcontext()
    ):
        if args.once:
            job.catch_up(args.landing_dir, args.files_per_refresh)
            _show(job.read(), args)
        else:
            _run_until_stopped(job, args)


def _run_until_stopped(job: LiveJob, args: argparse.Namespace) -> None:
    """Run until failure or a stop signal. Let the current micro-batch finish unless a second signal arrives."""
    with _capture_stop_signals() as received_signals:
        query = job.start(
            args.landing_dir, args.refresh_seconds, args.files_per_refresh
        )
        next_display_time = time.monotonic()
        while not received_signals and not query.awaitTermination(1):
            if not job.only_appends and time.monotonic() >= next_display_time:
                next_display_time = time.monotonic() + args.refresh_seconds
                _show(job.spark.table(job.name), args)
        stop_after_refresh(query, is_urgent=lambda: len(received_signals) > 1)


@contextmanager
def _capture_stop_signals() -> Iterator[list[int]]:
    """Record SIGINT and SIGTERM without raising, since an exception would interrupt any in-flight JVM call."""
    received_signals = []
    previous_handlers = {
        signum: signal.signal(signum, lambda sig, frame: received_signals.append(sig))
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.rows:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=DISPLAY_ROW_LIMIT,
        help="rows to print; 0 prints none",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    batch = add_command(
        "batch",
        _run_batch_command,
        "turn the three CSV exports into curated tables and the agent dashboard",
    )
    quarantine = add_command(
        "quarantine",
        _run_quarantine_command,
        "load the CSV exports strictly, setting malformed lines aside",
    )
    supervisors = add_command(
        "supervisors",
        _run_supervisors_command,
        "print the supervisor report from the curated tables",
    )
    for subparser in (batch, quarantine, supervisors):
        subparser.add_argument(
            "base_dir",
            help="folder of interactions.csv, agents.csv and supervisors.csv",
        )
    for subparser in (batch, quarantine):
        subparser.add_argument(
            "--exports-dir",
            help="folder of the CSV exports, if they are not in base_dir",
        )
    for subparser in (batch, supervisors):
        subparser.add_argument(
            "--format", default=PARQUET, help="format of the stored tables"
        )
    batch.add_argument(
        "--header", action="store_true", help="skip lines that hold the column names"
    )
    batch.add_argument(
        "--least-complete-pct",
        type=float,
        default=0,
        help="stop if fewer of an export's rows have their ids",
    )

    query = add_command(
        "query", _run_query_command, "run one query on a folder of stored tables"
    )
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    query.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )

    merge = add_command(
        "merge",
        _run_merge_command,
        "merge deliveries into the stored interactions and refresh their totals",
    )
    merge.add_argument("store_dir")
    merge.add_argument("deliveries", help="Parquet file or folder in the feed's schema")
    merge.add_argument(
        "--start-from",
        metavar="DATA_DIR",
        help="create the store from these tables if it is new",
    )

    live = add_command(
        "live", _run_live_command, "follow a landing folder until interrupted"
    )
    live.add_argument("job", choices=_LIVE_JOBS)
    live.add_argument("landing_dir")
    live.add_argument(
        "job_dir",
        help="where the job keeps its checkpoint and results; reuse it to resume",
    )
    live.add_argument(
        "--rosters",
        metavar="DATA_DIR",
        help="folder of agents.parquet and supervisors.parquet",
    )
    live.add_argument("--refresh-seconds", type=float, default=REFRESH_SECONDS)
    live.add_argument("--files-per-refresh", type=int)
    live.add_argument(
        "--expected-gb",
        type=float,
        help="size a new job's state for this much input in its lifetime",
    )
    live.add_argument("--once", action="store_true", help="catch up and stop")
    live.add_argument(
        "--record-metrics",
        action="store_true",
        help="store each refresh's latency and freshness",
    )
    return parser
