"""Loads that share a bucket spec, so Spark can join and rank their rows by key without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskpulse.operators.joins import estimate_size_bytes
from deskpulse.session import SHUFFLE_PARTITIONS
from deskpulse.sources.filesystem import list_names
from deskpulse.sources.tables import ENCODING_OPTIONS, create_empty_df
from deskpulse.sources.versioned import VersionedFolders

_BUCKETS_PREFIX = "buckets-"
_MAX_HASH_JOIN_BUCKET_BYTES = 32 * 2**20


class BucketedLoads(VersionedFolders):
    """A bucketed table with one versioned folder per load. New tables get one bucket per shuffle partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        bucket_counts = (
            name.removeprefix(_BUCKETS_PREFIX)
            for name in list_names(spark, path)
            if name.startswith(_BUCKETS_PREFIX)
        )
        self.key = key
        self.n_buckets = int(next(bucket_counts, spark.conf.get(SHUFFLE_PARTITIONS)))
        super().__init__(spark, f"{path}/{_BUCKETS_PREFIX}{self.n_buckets}", schema)

    def add(self, version: int, df: DataFrame) -> None:
        """Write a load as one sorted file per bucket. Missing columns are read as null."""

        def write_buckets(folder: str) -> None:
            writer = df.repartition(self.n_buckets, self.key).write.bucketBy(
                self.n_buckets, self.key
            )
            with self._passing_name() as table_name:
                writer.sortBy(self.key).saveAsTable(
                    table_name, "parquet", "overwrite", path=folder, **ENCODING_OPTIONS
                )

        self._commit(version, write_buckets)

    def read(self, start_version: int, end_version: int | None = None) -> DataFrame:
        """Read the loads from `start_version` to `end_version`, inclusive, as one bucketed table."""
        folder_names = [
            path.rpartition("/")[2]
            for version, path in self.folders(end_version).items()
            if version >= start_version
        ]
        if not folder_names:
            return create_empty_df(self.spark, self.schema)
        location = f"{self.path}/{{{','.join(folder_names)}}}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        with self._passing_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def as_smaller_side(self, df: DataFrame) -> DataFrame:
        """Hint a shuffle hash join if one bucket of `df` fits in memory. This also avoids sorting the larger side."""
        return (
            df.hint("shuffle_hash")
            if estimate_size_bytes(df) <= self.n_buckets * _MAX_HASH_JOIN_BUCKET_BYTES
            else df
        )

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark keeps bucket metadata only in its catalog. The table is external, so dropping it preserves the files.
        """
        table_name = f"deskpulse_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
