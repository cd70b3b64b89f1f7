"""Service metrics for streaming jobs, including latency and throughput."""

import threading
from datetime import datetime
from typing import Self
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from deskpulse.dataset import Dataset
from deskpulse.functions import measures
from deskpulse.operators.totals import agent_totals
from deskpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from deskpulse.sources.appended import AppendTable
from deskpulse.sources.landing import ARRIVALS_OBSERVATION
from deskpulse.sources.replay import split_feed_into_loads
from deskpulse.sources.workspace import new_scratch_path
from deskpulse.streaming.counting import FactChanges, FeedJob
from deskpulse.streaming.live import TRACK_STATE_ROWS_SETTING, LiveJob, replay

SERVICE_METRICS = build_schema(
    refresh_no=LONG,
    refreshed_at=TIMESTAMP,
    records=LONG,
    processing_seconds=DOUBLE,
    records_per_second=DOUBLE,
    latency_seconds=DOUBLE,
    feed_lag_seconds=DOUBLE,
    freshness_seconds=DOUBLE,
    complete_pct=DOUBLE,
    state_rows=LONG,
    state_bytes=LONG,
)

_RECORDING_TIMEOUT_SECONDS = 300


class MetricsRecorder(StreamingQueryListener):
    """Context manager that appends a row to `table`, in the job's folder, for each non-empty micro-batch of `job`.

    - `latency_seconds` is the time from the batch's oldest file landing to the result being published.
    - `feed_lag_seconds` is the time from the batch's latest interaction end to its latest arrival, based on the
      feed's own timestamps. It is null for inputs without arrival times.
    - `freshness_seconds` is how far the result lags the source when published: the feed lag plus the time since the
      newest file landed. Each term uses a single clock, so a replay reports what the job would have achieved live.
    - `complete_pct` is the percentage of records with both mandatory IDs; null for CSV files.
    - `state_rows` and `state_bytes` are the state store's row count and memory usage.

    Start and stop the job inside the `with` block. Exiting waits until the metrics of all micro-batches are written.
    """

    def __init__(self, job: LiveJob):
        self.job = job
        self.table = AppendTable(
            job.spark, f"{job.folder}/service_metrics", SERVICE_METRICS
        )
        self._ended: dict[UUID, threading.Event] = {}
        self._failure: Exception | None = None

    def __enter__(self) -> Self:
        self.job.state_settings = {
            **self.job.state_settings,
            TRACK_STATE_ROWS_SETTING: "true",
        }
        self.job.spark.streams.addListener(self)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *exc_details) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            self.job.spark.streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.job.name:
            self._ended[event.runId] = threading.Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._ended and progress.numInputRows:
            try:
                self.table.append(
                    progress.batchId, _progress_to_df(self.job.spark, progress)
                )
            except Exception as exc:
                # Spark only logs listener exceptions, so save this one to re-raise when the context exits.
                self._failure = exc
                raise

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self._ended:
            self._ended[event.runId].set()

    def _wait(self) -> None:
        if not all(
            terminated.wait(_RECORDING_TIMEOUT_SECONDS)
            for terminated in self._ended.values()
        ):
            raise TimeoutError(
                f"The metrics of {self.job.name} are still being recorded"
            )
        if self._failure:
            raise self._failure


class MonitoredDashboard(FeedJob):
    """Maintains the agent dashboard from the feed, including corrections."""

    name = "monitored_agent_dashboard"
    counts = "last"
    needs = ("agent_id", "duration_seconds", "resolved")

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        super().__init__(spark, folder, name)
        self.totals = self._totals("dashboard", build_schema(agent_id=STRING))

    def apply(self, changes: FactChanges, batch_id: int) -> None:
        self.totals.add(batch_id, agent_totals(changes.signed(), weight="weight"))

    def read(self) -> DataFrame:
        return self.totals.read().select("agent_id", *measures.dashboard_metrics())


def _progress_to_df(spark: SparkSession, progress: StreamingQueryProgress) -> DataFrame:
    processing_seconds = progress.durationMs["triggerExecution"] / 1000
    refreshed_at = (
        datetime.fromisoformat(progress.timestamp).timestamp() + processing_seconds
    )
    arrivals = progress.observedMetrics[ARRIVALS_OBSERVATION].asDict()
    metrics = {
        "refresh_no": progress.batchId,
        "refreshed_at": refreshed_at,
        "records": arrivals["records"],
        "processing_seconds": processing_seconds,
        "records_per_second": arrivals["records"] / processing_seconds,
        "latency_seconds": refreshed_at - arrivals["oldest_landed"],
        "feed_lag_seconds": arrivals.get("feed_lag"),
        "freshness_seconds": refreshed_at
        - arrivals["newest_landed"]
        + (arrivals.get("feed_lag") or 0),
        "complete_pct": (
            arrivals["complete"] * 100 / arrivals["records"]
            if "complete" in arrivals
            else None
        ),
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
    }
    columns = [
        F.lit(metrics[field.name]).cast(field.dataType).alias(field.name)
        for field in SERVICE_METRICS
    ]
    return spark.range(1, numPartitions=1).select(columns)


def stream_service_metrics(
    spark: SparkSession, data_dir: str, refreshes: int = 7
) -> DataFrame:
    """Replay the feed through the monitored dashboard and return the metrics for each micro-batch."""
    job = MonitoredDashboard(spark, new_scratch_path(spark, "live-monitored"))
    with MetricsRecorder(job) as recorder:
        replay(job, split_feed_into_loads(Dataset(spark, data_dir).feed(), refreshes))
    return recorder.table.read()
