"""Replay historical data as files, so a job can be backfilled through its normal input path.

Every stored row is written exactly once, unchanged.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.folders import to_partition_value
from deskpulse.operators.joins import get_source_size_bytes
from deskpulse.session import get_small_task_settings, temporary_settings
from deskpulse.sources.tables import ENCODING_OPTIONS

_HASH_SPACE_SIZE = 2**32

# The reader strips one trailing CR per line, so writing CRLF preserves a trailing CR that is part of the data.
_LINE_END = "\r\n"


def restore_csv(lines: DataFrame, path: str) -> None:
    """Write archived CSV lines to files in a new folder."""
    lines.select("raw_line").write.text(path, lineSep=_LINE_END)


def land_csv_files(lines: DataFrame, folder: str) -> None:
    """Append archived CSVs to a landing folder as part files, partitioned by `to_partition_value(file_name)`."""
    output_df = lines.select(
        to_partition_value(F.col("file_name")).alias("file_name"), "raw_line"
    )
    writer = (
        output_df.hint("rebalance", "file_name")
        .write.mode("append")
        .partitionBy("file_name")
    )
    writer.text(folder, lineSep=_LINE_END)


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append `rows` to a landing folder. Large loads produce more files, not larger ones, so jobs can batch them."""
    with temporary_settings(
        rows.sparkSession,
        get_small_task_settings(rows.sparkSession, get_source_size_bytes(rows)),
    ):
        rows.write.mode("append").options(**ENCODING_OPTIONS).parquet(folder)


def split_feed_into_loads(feed: DataFrame, num_loads: int) -> Iterator[DataFrame]:
    """Split the feed into `num_loads` consecutive `batch_id` ranges, oldest first."""
    min_batch_id, max_batch_id = feed.agg(
        F.zeroifnull(F.min("batch_id")), F.zeroifnull(F.max("batch_id"))
    ).first()
    boundaries = [
        min_batch_id + (max_batch_id + 1 - min_batch_id) * index // num_loads
        for index in range(num_loads + 1)
    ]
    for start, next_start in zip(boundaries, boundaries[1:]):
        yield feed.filter(F.col("batch_id").between(start, next_start - 1))


def split_rows_into_loads(
    rows: DataFrame, partition_key: str, num_loads: int
) -> Iterator[DataFrame]:
    """Hash-partition `rows` by `partition_key` into `num_loads` similarly sized loads, in no particular order."""
    bucket = F.floor(
        (F.hash(partition_key).cast("long") + _HASH_SPACE_SIZE // 2)
        * num_loads
        / _HASH_SPACE_SIZE
    )
    for index in range(num_loads):
        yield rows.filter(bucket == index)
