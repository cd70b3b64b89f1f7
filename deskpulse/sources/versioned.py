"""Idempotent updates to Parquet tables, which have no transactions.

Data is never modified in place. Each update is an ordinary Spark write to a new version directory, which becomes visible
once its commit marker is written. Readers therefore never see a partial update, and retrying an already committed
version is a no-op. Assumes a single writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskpulse.sources.filesystem import OwnedFolders, exists, list_names, write_bytes
from deskpulse.sources.tables import create_empty_df, read_table, write_table

_VERSION_PREFIX = "version="
_COMMIT_MARKER = "_COMMITTED"


class VersionedFolders:
    """Base class for tables stored as one directory per version.

    If `kept_versions` is N, directories written by this instance are deleted once none of the latest N versions needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        kept_versions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.kept_versions = kept_versions
        self._committed: dict[int, str] = {}
        self._is_sole_writer = False
        self._own = OwnedFolders()

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.folders(), default=-1)

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Map each committed version up to and including `version` to its directory, oldest first."""
        if not self._is_sole_writer:
            self._look_for_folders()
        return {
            number: path
            for number, path in self._committed.items()
            if version is None or number <= version
        }

    def take_over(self) -> None:
        """Declare this instance the only writer from now on, so that the directory listing can be cached."""
        self._look_for_folders()
        self._is_sole_writer = True

    def superseded(self, version: int | None = None) -> list[str]:
        """Return the directories that are not needed by `version` or any later version."""
        return []

    def remove_superseded(self, version: int | None = None) -> list[str]:
        """Delete the superseded directories written by this instance, and return the rest for their owner to delete."""
        superseded_dirs = self.superseded(version)
        unowned_dirs = [
            directory for directory in superseded_dirs if directory not in self._own
        ]
        for directory in superseded_dirs:
            if directory in self._own:
                self._remove(directory)
        return unowned_dirs

    def _look_for_folders(self) -> None:
        known_dirs = set(self._committed.values())
        version_dirs = (
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
        )
        committed_dirs = (
            path
            for path in version_dirs
            if path in known_dirs or exists(self.spark, f"{path}/{_COMMIT_MARKER}")
        )
        self._committed = {parse_version(path): path for path in committed_dirs}

    def _remove(self, directory: str) -> None:
        self._own.remove(self.spark, directory)
        if self._committed[parse_version(directory)] == directory:
            del self._committed[parse_version(directory)]

    def _commit(
        self, version: int, write: Callable[[str], object], suffix: str = ""
    ) -> None:
        if version <= self.latest():
            return
        version_dir = f"{self.path}/{_VERSION_PREFIX}{version:012d}{suffix}"
        self._own.claim(self.spark, version_dir)
        write(version_dir)
        write_bytes(self.spark, f"{version_dir}/{_COMMIT_MARKER}", b"")
        self._committed[version] = version_dir
        if self.kept_versions and version >= self.kept_versions:
            self.remove_superseded(version - self.kept_versions + 1)


class SnapshotTable(VersionedFolders):
    """A small table, such as a dashboard, where each version is a full snapshot."""

    def read(self, version: int | None = None) -> DataFrame:
        version_dirs = self.folders(version)
        if not version_dirs:
            return create_empty_df(self.spark, self.schema)
        return read_table(self.spark, version_dirs[max(version_dirs)], self.schema)

    def replace(self, version: int, df: DataFrame) -> None:
        self._commit(
            version,
            lambda version_dir: write_table(df.select(self.schema.names), version_dir),
        )

    def superseded(self, version: int | None = None) -> list[str]:
        return list(self.folders(version).values())[:-1]


def parse_version(path: str) -> int:
    """Parse the version number from the path of a version directory or one of its partitions."""
    return int(path.rpartition(f"/{_VERSION_PREFIX}")[2][:12])
