"""Utilities for running NumPy code on size-bounded slices inside Spark tasks."""

import io
import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.corpus import text_or_empty
from deskpulse.operators.joins import estimate_size_bytes
from deskpulse.sources.filesystem import write_bytes
from deskpulse.sources.workspace import (
    new_scratch_path,
    shared_folder,
    write_with_metrics,
)

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**20

_SMALL_BYTES_PER_CORE = 4 * 2**20
_MIN_TASK_BYTES = 2**19
_ROWS_PER_WRITER = 200_000
_STRIPE_BYTES = 2**17
_ONE_LEVEL_BYTES = 64 * 2**30
_FAN_IN = 1024
_ALIGNMENT = 128
_ROWS_PER_BATCH = 2**9
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LIBRARY_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors. Skipped when running from an archive, since they already have it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _LIBRARY_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _LIBRARY_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_LIBRARY_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{shared_folder(spark).rstrip('/')}/deskpulse-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(write_bytes(spark, path, zip_buffer.getvalue()))
        _shipped_contexts.add(spark.sparkContext)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use every core. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if 2 * _MIN_TASK_BYTES <= size_bytes < n_cores * _SMALL_BYTES_PER_CORE:
        return df.repartition(min(n_cores, size_bytes // _MIN_TASK_BYTES))
    return df


def materialize_with_stats(
    df: DataFrame, label: str, n_input_rows: int, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize one iteration's output and return it with its `n_rows` and `aggregates` metrics.

    These outputs shrink quickly, so the writer count scales with `n_input_rows` to avoid small files in later iterations.
    """
    coalesced_df = df.coalesce(n_input_rows // _ROWS_PER_WRITER + 1)
    return write_with_metrics(
        coalesced_df,
        new_scratch_path(df.sparkSession, label),
        n_rows=F.count("*"),
        **aggregates,
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one slice at a time, replacing nulls with empty strings."""
    ship_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, slice_bytes):
                yield func(texts[chunk])

    # Mark as nondeterministic, or predicate pushdown would duplicate the UDF call when filtering on its result.
    return apply_to_slices.asNondeterministic()(text_or_empty())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_over_texts(
    documents: DataFrame,
    add: Callable[[pa.Array, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all texts into an array of fixed `shape`, using `add` to accumulate each slice in place."""

    def add_slices(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        for chunk in slice_by_bytes(batch["text"]):
            add(batch["text"][chunk], acc)

    total = np.zeros(shape, dtype)
    for row in (
        summed_stripes(documents, [text_or_empty()], add_slices, shape, dtype)
        .toArrow()
        .to_pylist()
    ):
        stripe = np.frombuffer(row["stripe"], dtype)
        total.ravel()[row["start"] : row["start"] + len(stripe)] = stripe
    return total


def summed_stripes(
    documents: DataFrame,
    columns: list[Column | str],
    add: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
    unit: int = 1,
    in_parts: bool = False,
) -> DataFrame:
    """Aggregate batches of `columns` into an array with `add`, and return each non-zero stripe's offset and bytes.

    Each task fills a local accumulator, which is split into stripes at multiples of `unit` values and summed by reducers.
    Large inputs use a two-level tree aggregation so that no reducer has to fetch from every map task.
    `in_parts` returns partial sums, which saves a shuffle when the caller already groups the stripes by start.
    """
    stripe_size = max(_STRIPE_BYTES // np.dtype(dtype).itemsize // unit, 1) * unit
    schema = "start long, stripe binary"

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = aligned_zeros(shape, dtype)
        for batch in batches:
            add(batch, acc)
        for start in range(0, acc.size, stripe_size):
            if (stripe := acc.ravel()[start : start + stripe_size]).any():
                yield pa.record_batch({"start": [start], "stripe": [stripe.tobytes()]})

    def merge_stripes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = sum(
            np.frombuffer(partial.as_buffer(), dtype)
            for batch in batches
            for partial in batch["stripe"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "stripe": [stripe.tobytes()]})

    stripes = map_batches(documents.select(columns), aggregate_partition, schema)
    if estimate_size_bytes(documents) > _ONE_LEVEL_BYTES:
        with_branch = stripes.withColumn(
            "branch", F.floor(F.spark_partition_id() / _FAN_IN)
        )
        stripes = with_branch.groupBy("start", "branch").applyInArrow(
            merge_stripes, schema
        )
    return (
        stripes
        if in_parts
        else stripes.groupBy("start").applyInArrow(merge_stripes, schema)
    )


def aligned_zeros(shape: tuple[int, ...], dtype: type | np.dtype) -> np.ndarray:
    """Allocate a 128-byte-aligned array of zeros, so that a row of 32 floats spans two cache lines instead of three."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    padded = np.zeros(n_bytes + _ALIGNMENT, np.uint8)
    start = -padded.ctypes.data % _ALIGNMENT
    return padded[start : start + n_bytes].view(dtype).reshape(shape)


def take_rows(matrix: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather `matrix[indices]` into the first rows of `out`. Indices must be valid: bounds checking would cost a copy."""
    return matrix.take(indices, 0, out[: len(indices)], "wrap")


def add_rows(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add whole rows, equivalent to `np.add.at(sums, indices, values)` for contiguous float32 matrices.

    For duplicate indices within a batch, the row-wise write applies only the last update. The rest are added element-wise.
    """
    width = sums.shape[1]
    indices = indices.astype(np.intp, copy=False)
    buffer = np.empty((_ROWS_PER_BATCH, width), sums.dtype)
    sums_row_view, buffer_row_view = (
        matrix.view((np.void, width * sums.itemsize)) for matrix in (sums, buffer)
    )
    positions = np.arange(_ROWS_PER_BATCH, dtype=np.uint16)
    last_position = np.empty(len(sums), np.uint16)
    is_pending = np.empty(len(indices), bool)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        batch_indices = indices[batch]
        updated_rows = take_rows(sums, batch_indices, buffer)
        updated_rows += values[batch]
        sums_row_view.put(batch_indices, buffer_row_view)
        last_position[batch_indices] = batch_positions = positions[: len(batch_indices)]
        np.not_equal(
            last_position[batch_indices], batch_positions, out=is_pending[batch]
        )

    # Viewing the data as complex64 adds two adjacent floats per operation.
    cell_dtype, n_cells = (
        (np.float32, width) if width % 2 else (np.complex64, width // 2)
    )
    (pending,) = is_pending.nonzero()
    cell_indices = (indices[pending] * n_cells)[:, None] + np.arange(n_cells)
    np.add.at(
        sums.ravel().view(cell_dtype),
        cell_indices.ravel(),
        values.take(pending, axis=0).ravel().view(cell_dtype),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group `values` into one list per parent index, from 0 to `n_lists` - 1. Values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)), values
    )
