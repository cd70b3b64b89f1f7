"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

Row number `i` maps to position `p = permutation(i)`, which is slot `p div n_shards` of shard `p mod n_shards`. Shard
row counts therefore differ by at most one and slots are contiguous. No lookup table is needed: the mapping can be
computed in either direction from the seed and the row count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.corpus import PassthroughColumns
from deskpulse.llm.prefix_sums import to_global_prefix_sums
from deskpulse.llm.tasks import releasing_shuffles, ship_library
from deskpulse.llm.words import mix64
from deskpulse.sources.tables import ENCODING_OPTIONS

_FEISTEL_ROUNDS = 8

# monotonically_increasing_id() stores the row number within each partition in the lowest 33 bits.
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers 0 .. `size` - 1."""

    size: int
    seed: int = 0

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed]))
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network over a power-of-four domain below 4 * `size`, cycle-walking out-of-range values."""
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int = 16, seed: int = 0, sort_key: str = "doc_id"
) -> DataFrame:
    """Return `df` with a zero-based shard column and a zero-based slot within each shard.

    Rows are numbered by `sort_key`, nulls first, with a row hash as the tiebreaker, so the result depends on the data
    and the seed, not on the storage layout. Duplicate rows each get a slot, and nulls and long values pass through
    unchanged. Existing shard or slot columns are replaced. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    spark = df.sparkSession
    # Identical rows are interchangeable, so sorting by source partition safely reduces skew from heavy duplication.
    sort_cols = {
        "key": df[sort_key],
        "digest": F.xxhash64(F.struct("*").cast("string")),
        "source": F.spark_partition_id(),
    }
    passthrough = PassthroughColumns(df, **sort_cols)
    sorted_df = (
        passthrough.rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*sort_cols)
    )
    local_index_cols = {
        "position": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
        "weight": F.lit(1),
    }
    with releasing_shuffles(spark):
        numbered_df, n_rows = to_global_prefix_sums(
            sorted_df.withColumns(local_index_cols), "numbered"
        )

    ship_library(spark)
    permutation = Permutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation(row_numbers.to_numpy()))

    return passthrough.restore(
        numbered_df.withColumn("place", permute("position")),
        shard=(F.col("place") % n_shards).cast("int"),
        slot=F.expr(f"place div {n_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks write each shard. Reading a shard's files in name order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.options(**ENCODING_OPTIONS).partitionBy("shard").parquet(path)
