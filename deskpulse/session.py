"""SparkSession setup and tuning for these jobs. The library also works with any other session."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from deskpulse.sources.filesystem import get_size_bytes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Static configs can't be changed in a running session, so only `settings` can override them.
_STARTUP_SETTINGS = {
    # Refreshes and iterations repeatedly build the same plans. These two settings reduce that overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Cluster and spark-submit settings take precedence over these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# This much Parquet expands to about 0.5 GB of rows, which a task can sort without spilling.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 100_000

# Each sort or aggregation buffers its own copy of the rows, so stages with several get less input per task.
TASK_BYTES_SETTING = "spark.deskpulse.taskBytes"
DEFAULT_TASK_BYTES = 16 * 2**20


def build_session(
    app_name: str = "deskpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to actions run and streams started inside the block, then restore the previous values."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def configure_shuffle_partitions(spark: SparkSession, inputs: Iterable[str]) -> None:
    """Set the shuffle partition count from the total size of the `inputs` paths, unless already configured.

    Adaptive query execution (AQE) coalesces small partitions, but never splits a shuffle that has too few.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            estimate_partition_count(
                spark, sum(get_size_bytes(spark, path) for path in inputs)
            ),
        )


def estimate_partition_count(spark: SparkSession, input_bytes: int) -> int:
    required = min(input_bytes // _INPUT_BYTES_PER_PARTITION + 1, _MAX_PARTITIONS)
    return max(required, spark.sparkContext.defaultParallelism)


def get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def get_small_task_partition_count(spark: SparkSession, input_bytes: int) -> int | None:
    """Return a partition count, no lower than the session's, that limits input per task to `get_task_bytes`.

    Return None if the session's partitions meet that limit even after AQE coalesces them to one per core.
    """
    required = min(input_bytes // get_task_bytes(spark) + 1, _MAX_PARTITIONS)
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def get_small_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that limit scan and shuffle tasks to `get_task_bytes`, or an empty dict for small inputs."""
    num_partitions = get_small_task_partition_count(spark, input_bytes)
    if num_partitions is None:
        return {}
    scan_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        get_task_bytes(spark),
    )
    return {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_bytes),
    }
