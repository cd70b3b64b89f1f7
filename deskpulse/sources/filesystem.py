"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the file sizes in `folder`, excluding the hidden and metadata files that Spark ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getLen()
        for entry in entries
        if not entry.getPath().getName().startswith(("_", "."))
    ]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI. Raises if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


class OwnedFolders:
    """Tracks the folders one owner created in this run and refuses to delete anything outside them."""

    def __init__(self):
        self._made: set[str] = set()

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._made))

    def __contains__(self, folder: str) -> bool:
        """Return whether `folder` is an owned folder or a direct child of one."""
        parent, _, name = folder.rpartition("/")
        return folder in self._made or (
            parent in self._made and name not in ("", ".", "..")
        )

    def claim(self, spark: SparkSession, folder: str) -> None:
        """Register `folder` as owned, unless it already exists. Call this before writing to it."""
        if not exists(spark, folder):
            self._made.add(folder)

    def remove(self, spark: SparkSession, folder: str) -> None:
        if folder not in self:
            raise KeyError(folder)
        self._made.discard(folder)
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
