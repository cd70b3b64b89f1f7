"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from deskpulse.operators.joins import can_broadcast
from deskpulse.sources.filesystem import OwnedFolders
from deskpulse.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch: ContextVar[OwnedFolders | None] = ContextVar("scratch", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="deskpulse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    path = f"{shared_folder(spark).rstrip('/')}/deskpulse/{label}-{uuid.uuid4().hex}"
    if scratch_dirs := _scratch.get():
        scratch_dirs.claim(spark, path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Consume or save any results before then."""
    scratch_dirs = OwnedFolders()
    token = _scratch.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in scratch_dirs:
            scratch_dirs.remove(spark, path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to a scratch table and read it back, truncating its lineage and giving Spark its actual size."""
    return write_table(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def keeping_latest(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration step. A table is deleted once the next is written, or on exit."""
    scratch_dirs = OwnedFolders()

    def materialize_step(frame: DataFrame) -> DataFrame:
        previous_paths = list(scratch_dirs)
        new_path = new_scratch_path(spark, label)
        scratch_dirs.claim(spark, new_path)
        materialized_df = write_table(frame, new_path)
        for path in previous_paths:
            scratch_dirs.remove(spark, path)
        return materialized_df

    try:
        yield materialize_step
    finally:
        for path in scratch_dirs:
            scratch_dirs.remove(spark, path)


def materialize_for_broadcast(aggregated_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate to get its actual size if its estimated size rules out a broadcast.

    Spark estimates an aggregate to be about as large as its input.
    """
    return (
        aggregated_df
        if can_broadcast(aggregated_df)
        else materialize(aggregated_df, label)
    )


def write_with_metrics(
    frame: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `frame` and return the written table with the values of `aggregates`, observed in the same pass."""
    observation = Observation()
    written_df = write_table(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path,
    )
    return written_df, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
