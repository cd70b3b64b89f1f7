"""Tables partitioned by team or by day, where an update overwrites whole partitions without reading the others.

The partition overwrite is safe to interrupt at any point: new partitions are written to a version directory, and each
partition is read from the latest version that contains it.
"""

import math
from collections import defaultdict
from collections.abc import Collection
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.folders import NULL_PARTITION_VALUE
from deskpulse.sources.by_team import (
    read_by_team,
    team_partition_value,
    with_team_partition_columns,
)
from deskpulse.sources.filesystem import list_data_file_sizes, list_names, make_folder
from deskpulse.sources.tables import create_empty_df, read_table, write_partitioned
from deskpulse.sources.versioned import VersionedFolders, parse_version

TARGET_FILE_BYTES = 128 * 2**20

# By default, a version supersedes all earlier versions of its partitions. If its directory name ends in this separator
# and a version number, it only supersedes versions from that number onward.
_FROM_SEPARATOR = "-from-"

PartitionValues = Collection[int | str | None]


class PartitionedTable(VersionedFolders):
    """A versioned table partitioned by the integer column `partition_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        kept_versions: int | None = None,
    ):
        super().__init__(spark, path, schema, kept_versions)
        self.column = partition_column
        self._listings: dict[str, dict[str, str]] = {}

    def parts(self, version: int | None = None) -> dict[str, list[str]]:
        """Map each partition value to the directories that hold its rows, oldest first."""
        partition_dirs = {}
        for version_dir in self.folders(version).values():
            from_version = int(
                version_dir.removeprefix(self.path).partition(_FROM_SEPARATOR)[2] or 0
            )
            for value, path in self._listing(version_dir).items():
                partition_dirs[value] = [
                    *(
                        older
                        for older in partition_dirs.get(value, ())
                        if parse_version(older) < from_version
                    ),
                    path,
                ]
        return partition_dirs

    def read(
        self, parts: PartitionValues | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the partitions in `parts` (default: all) as of `version` (default: latest)."""
        partition_dirs = self.parts(version)
        selected_values = partition_dirs if parts is None else _names(parts)
        return self._read_folders(
            [
                path
                for value in selected_values
                for path in partition_dirs.get(value, ())
            ]
        )

    def replace(
        self,
        version: int,
        df: DataFrame,
        parts: PartitionValues = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`. Partitions in `parts` that receive no rows are truncated."""

        def write(version_dir: str) -> None:
            self._write(df, version_dir, rebalance)
            partition_dirs = self.parts()
            overwritten_names = {
                partition_dirs[value][0].rpartition("/")[2]
                for value in _names(parts) & partition_dirs.keys()
            }
            for name in overwritten_names.difference(
                list_names(self.spark, version_dir)
            ):
                make_folder(self.spark, f"{version_dir}/{name}")

        self._commit(version, write)

    def append(self, version: int, df: DataFrame) -> None:
        self._commit(
            version,
            lambda version_dir: self._write(df, version_dir, True),
            f"{_FROM_SEPARATOR}{version}",
        )

    def superseded(self, version: int | None = None) -> list[str]:
        active_dirs = set(chain.from_iterable(self.parts(version).values()))
        superseded_dirs = []
        for version_dir in list(self.folders(version).values())[:-1]:
            stale_dirs = [
                path
                for path in self._listing(version_dir).values()
                if path not in active_dirs
            ]
            superseded_dirs += (
                [version_dir]
                if len(stale_dirs) == len(self._listing(version_dir))
                else stale_dirs
            )
        return superseded_dirs

    def _remove(self, directory: str) -> None:
        self._listings.pop(self._committed[parse_version(directory)], None)
        super()._remove(directory)

    def _listing(self, version_dir: str) -> dict[str, str]:
        """List a version's partition directories by value. Cached, because a committed version never gains partitions."""
        if version_dir not in self._listings:
            names = (
                name
                for name in list_names(self.spark, version_dir)
                if name.startswith(f"{self.column}=")
            )
            self._listings[version_dir] = {
                unquote(name.partition("=")[2]): f"{version_dir}/{name}"
                for name in names
            }
        return self._listings[version_dir]

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema, folders=paths).select(
            self.schema.names
        )

    def _write(self, df: DataFrame, version_dir: str, rebalance: bool) -> None:
        write_partitioned(
            df.select(self.schema.names), version_dir, self.column, rebalance=rebalance
        )


class TeamPartitionedTable(PartitionedTable):
    """A table partitioned by `team`, with each file sorted by `agent_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, "team")

    @staticmethod
    def parts_of(df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. There is one per team, so the result is small."""
        return df.agg(F.collect_set(team_partition_value())).first()[0]

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the small files left by appends into files of about `target_bytes`.

        Each team is rewritten from its first directory with small files onward, and only if that reduces its file count.
        """
        file_counts_by_version = defaultdict(dict)
        for team, paths in self.parts().items():
            sizes_by_dir = [list_data_file_sizes(self.spark, path) for path in paths]
            start_index = next(
                (
                    i
                    for i, sizes in enumerate(sizes_by_dir)
                    if 2 * sum(sizes) < len(sizes) * target_bytes
                ),
                len(sizes_by_dir),
            )
            candidate_sizes = list(chain.from_iterable(sizes_by_dir[start_index:]))
            if len(candidate_sizes) > (
                n_files := math.ceil(sum(candidate_sizes) / target_bytes)
            ):
                file_counts_by_version[parse_version(paths[start_index])][
                    team
                ] = n_files
        for from_version, n_files in file_counts_by_version.items():
            self._rewrite(from_version, n_files)

    def _rewrite(self, from_version: int, file_counts: dict[str, int]) -> None:
        partition_dirs = self.parts()
        source_dirs = [
            path
            for team in file_counts
            for path in partition_dirs[team]
            if parse_version(path) >= from_version
        ]
        df = self._read_folders(source_dirs)
        team_file_count = F.map_from_arrays(
            F.lit(list(file_counts)), F.lit(list(file_counts.values()))
        )[team_partition_value()]
        n_tasks = max(
            sum(file_counts.values()) - len(file_counts),
            self.spark.sparkContext.defaultParallelism,
        )
        df = df.repartition(
            n_tasks, "team", F.pmod(F.xxhash64(*df.columns), team_file_count)
        )
        self._commit(
            self.latest() + 1,
            lambda version_dir: self._write(df, version_dir, False),
            f"{_FROM_SEPARATOR}{from_version}",
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return read_by_team(self.spark, self.path, self.schema, folders=paths)

    def _write(self, df: DataFrame, version_dir: str, rebalance: bool) -> None:
        encoded_df = with_team_partition_columns(df.select(self.schema.names))
        write_partitioned(
            encoded_df, version_dir, "team", ["agent_id"], rebalance=rebalance
        )


def _names(parts: PartitionValues) -> set[str]:
    return {NULL_PARTITION_VALUE if value is None else str(value) for value in parts}
