"""Find document boundaries in unindexed flat token files by scanning for the separator token id.

Files are split into blocks that tasks read by byte range and scan independently, so one huge file is no slower than
many small ones. A prefix scan over the block summaries then gives each block the number of preceding documents and
the end offset of the last one. Tasks emit only separator positions, not token data.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tasks import map_batches
from deskpulse.session import SHUFFLE_PARTITIONS
from deskpulse.sources.workspace import materialize


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return file, document (zero-based), start, n_tokens and terminated for each document in the files at `path`.

    The files must contain only token ids of NumPy type `dtype`. `start` is the document's token offset in its file.
    `n_tokens` excludes the separator, so two consecutive separators delimit an empty document. A document may span any
    number of blocks, but not multiple files: ids after a file's last separator form a document with `terminated` false.
    Empty files and directories yield no documents. A file that is truncated in the middle of an id raises an error.
    """
    id_bytes = np.dtype(dtype).itemsize
    if block_tokens < 1 or not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            f"block_tokens must be positive, and the separator of type {dtype}"
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, file_size, block_start in zip(*batch.to_pydict().values()):
                if file_size % id_bytes:
                    raise ValueError(f"{file} ends in the middle of an id")
                filesystem, file_path = open_filesystem(file)
                with filesystem.open_input_file(file_path) as source:
                    n_bytes = min(
                        block_tokens * id_bytes, file_size - block_start * id_bytes
                    )
                    ids = np.frombuffer(
                        source.read_at(n_bytes, block_start * id_bytes), dtype
                    )
                ends = block_start + np.flatnonzero(ids == separator)
                n_ids = file_size // id_bytes
                if block_start + len(ids) == n_ids and ids[-1] != separator:
                    ends = np.append(ends, n_ids)
                if len(ends):
                    summary = {
                        "file": file,
                        "n_ids": n_ids,
                        "n_ends": len(ends),
                        "last": ends[-1],
                        "ends": ends,
                    }
                    yield pa.RecordBatch.from_pylist([summary])

    blocks = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .filter("length > 0")
        .selectExpr(
            "path",
            "length",
            f"explode(sequence(0L, (length - 1) div {id_bytes}, {block_tokens}L)) AS first",
        )
        .repartition(int(spark.conf.get(SHUFFLE_PARTITIONS)), "path", "first")
    )
    summaries = map_batches(
        blocks,
        scan_blocks,
        "file string, n_ids long, n_ends long, last long, ends array<long>",
    )
    summaries = materialize(summaries, "separators")

    # The window processes only one small row per block: 131,072 rows for a 1 TiB file with the default settings.
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "file",
        "last",
        F.coalesce(F.sum("n_ends").over(preceding_blocks), F.lit(0)).alias(
            "ended_before"
        ),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    ).alias("previous")
    return (
        summaries.join(block_offsets, ["file", "last"])
        .select(
            "file",
            "n_ids",
            "ended_before",
            F.posexplode(F.arrays_zip(previous_ends, F.col("ends").alias("end"))),
        )
        .selectExpr(
            "file",
            "ended_before + pos AS document",
            "col.previous + 1 AS start",
            "col.end - col.previous - 1 AS n_tokens",
            "col.end < n_ids AS terminated",
        )
    )


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow filesystem and path, since Spark's own readers can't read byte ranges."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
