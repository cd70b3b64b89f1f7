"""Base class and helpers for streaming jobs: starting, backfilling, resuming, and serving results as views."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deskpulse.functions import utc
from deskpulse.functions.measures import TOTALS
from deskpulse.schemas import LONG, build_schema
from deskpulse.session import (
    SHUFFLE_PARTITIONS,
    estimate_partition_count,
    get_small_task_settings,
    temporary_settings,
)
from deskpulse.sources.filesystem import get_size_bytes
from deskpulse.sources.replay import split_feed_into_loads, land_rows
from deskpulse.sources.running_totals import DailyTotals, RunningTotals
from deskpulse.sources.split import PartitionedTable
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sources.workspace import temporary_scratch

REFRESH_SECONDS = 10

# A query on a job's result must finish within this many micro-batches, after which its input files may be deleted.
RETAINED_REFRESHES = 30

# A replay splits historical data into this many loads, and stops and resumes the job between them.
REPLAY_LOADS = 2

_POLL_SECONDS = 0.1

TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)

# State has one entry per interaction, so store it on disk in RocksDB. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count adds a lookup before every write.
    TRACK_STATE_ROWS_SETTING: "false",
}

# Each state partition has its own off-heap write buffers, so keep them small when there are many partitions.
_BACKLOG_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8"}


class LiveJob(ABC):
    """Base class for jobs that stream from a landing directory and store their checkpoint and results in `folder`.

    A new instance on the same folder resumes from the checkpoint. The current result is returned
    by `read`, and can be queried in SQL as the temporary view `name`, which is updated after every
    micro-batch. Append-only jobs have no view while running, because listing all of the table's
    files each time would eventually cost more than the micro-batch itself.
    """

    name: str
    only_appends = False
    output_mode = "update"
    state_settings: Mapping[str, str] = STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark, self.folder, self.name = spark, folder, name or self.name

    def start(
        self,
        landing_dir: str,
        refresh_seconds: float = REFRESH_SECONDS,
        files_per_refresh: int | None = None,
    ) -> StreamingQuery:
        """Stream from `landing_dir` until the caller stops the returned query."""
        if self.only_appends:
            self.spark.catalog.dropTempView(self.name)
        else:
            self.serve()
        interval = f"{round(refresh_seconds * 1000)} milliseconds"
        return self._launch(
            landing_dir,
            files_per_refresh,
            serving=not self.only_appends,
            processingTime=interval,
        )

    def catch_up(
        self, landing_dir: str, files_per_refresh: int | None = None
    ) -> StreamingQuery:
        """Process all available input, then stop and return the terminated query."""
        query = self._launch(
            landing_dir, files_per_refresh, serving=False, availableNow=True
        )
        query.awaitTermination()
        self.serve()
        return query

    def serve(self) -> None:
        """Register the current result as the temporary view `name`."""
        self.read().createOrReplaceTempView(self.name)

    @abstractmethod
    def stream(self, landing_dir: str, files_per_refresh: int | None) -> DataFrame:
        """Build the streaming DataFrame whose updated rows are passed to `refresh`."""

    @abstractmethod
    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. Must be idempotent, as a restart may replay the last batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _snapshots(self, table_name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder}/{table_name}", schema, RETAINED_REFRESHES
        )

    def _days(self, table_name: str, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{table_name}",
            build_schema(schema, day=LONG),
            "day",
            RETAINED_REFRESHES,
        )

    def _daily_totals(
        self, table_name: str, key_schema: StructType, time_col: str
    ) -> DailyTotals:
        return DailyTotals(
            self.spark,
            f"{self.folder}/{table_name}",
            key_schema,
            utc.to_epoch_day(time_col),
            RETAINED_REFRESHES,
        )

    def _totals(
        self,
        table_name: str,
        key_schema: StructType,
        totals_schema: StructType = TOTALS,
    ) -> RunningTotals:
        return RunningTotals(
            self.spark,
            f"{self.folder}/{table_name}",
            key_schema,
            totals_schema,
            RETAINED_REFRESHES,
        )

    def _launch(
        self,
        landing_dir: str,
        files_per_refresh: int | None,
        serving: bool,
        **trigger_options,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                self.refresh(batch_df, batch_id)
            if serving:
                self.serve()

        writer = self.stream(landing_dir, files_per_refresh).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.foreachBatch(process_batch)
            .queryName(self.name)
            .trigger(**trigger_options)
        )
        return start_stream(
            self.spark,
            writer,
            landing_dir,
            f"{self.folder}/checkpoint",
            self.state_settings,
        )


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    landing_dir: str,
    checkpoint_dir: str,
    settings: Mapping[str, str] = STATE_SETTINGS,
) -> StreamingQuery:
    """Start a streaming query with its partition count sized to the input backlog.

    The number of state partitions is fixed at the first start, and is at least the session's shuffle partition count.

    A micro-batch sorts its rows several times per task, in both the scan stage and the stateful stage,
    so a large backlog is split into more tasks rather than larger ones.
    """
    input_bytes = get_size_bytes(spark, landing_dir)
    with _use_default_settings(
        spark,
        {
            **settings,
            SHUFFLE_PARTITIONS: str(estimate_partition_count(spark, input_bytes)),
        },
    ):
        small_task_settings = get_small_task_settings(spark, input_bytes)
        with temporary_settings(spark, small_task_settings), _use_default_settings(
            spark, _BACKLOG_SETTINGS if small_task_settings else {}
        ):
            return writer.option("checkpointLocation", checkpoint_dir).start()


def stop_after_refresh(
    query: StreamingQuery, is_urgent: Callable[[], bool] = lambda: False
) -> None:
    """Stop the query after the current micro-batch to avoid wasting its work, or as soon as `is_urgent()` is true."""

    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
        and not is_urgent()
    ):
        query.awaitTermination(_POLL_SECONDS)
    query.stop()


def replay(
    job: LiveJob,
    loads: Iterable[DataFrame],
    write_load: Callable[[DataFrame, str], None] = land_rows,
) -> DataFrame:
    """Backfill a new job from historical data, one load at a time, and return its result."""
    landing_dir = f"{job.folder}/landing"
    for load_df in loads:
        write_load(load_df, landing_dir)
        job.catch_up(landing_dir)
    return job.spark.table(job.name)


def replay_feed(job: LiveJob, feed: DataFrame) -> DataFrame:
    return replay(job, split_feed_into_loads(feed, REPLAY_LOADS))


def _use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply `defaults` to settings that the session has not set.

    A streaming query copies the session's settings at startup, so they are only needed until it has started.
    """
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return temporary_settings(spark, missing_settings)
