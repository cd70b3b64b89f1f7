"""Detect skewed keys that have too many rows for one task.

Sampling only determines how work is partitioned. It never drops rows from the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import SHUFFLE_PARTITIONS

BLOCK_ROWS_SETTING = "spark.deskpulse.blockRows"
DEFAULT_BLOCK_ROWS = 5_000

_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 2**18
_HASH_SPACE_SIZE = 2**64


def get_max_blocks(spark: SparkSession, num_partitions: int | None = None) -> int:
    """Return the total block limit for skewed keys: enough to balance the shuffle, but few enough to broadcast."""
    num_tasks = max(
        num_partitions or int(spark.conf.get(SHUFFLE_PARTITIONS)),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_tasks * _BLOCKS_PER_PARTITION, _MAX_BLOCKS)


def sample_block_rows(
    df: DataFrame, row_id: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sample at most `get_max_blocks` rows, each representing an equal-sized block of the input.

    A key's sample count therefore estimates its block count. A hash of `row_id` selects about one row
    per minimum-size block, and the row with the lowest hash in each of `get_max_blocks` buckets is kept.
    The sample is deterministic across task retries, and Spark can push the filter below a
    deduplication on that id, where it costs a scan but no large shuffle. Pass `num_partitions` if
    the shuffle being balanced does not use the session's partition count.
    """
    spark = df.sparkSession
    rows_per_block = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    row_hash = F.xxhash64(*row_id)
    hash_threshold = -_HASH_SPACE_SIZE // 2 + _HASH_SPACE_SIZE // rows_per_block - 1
    return (
        df.filter(row_hash <= hash_threshold)
        .groupBy(F.pmod(row_hash, F.lit(get_max_blocks(spark, num_partitions))))
        .agg(F.min(F.struct(row_hash.alias("_draw"), *df.columns)).alias("probe"))
        .select("probe.*")
        .drop("_draw")
    )
