"""Persisted totals that are updated incrementally by applying signed deltas."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.measures import TOTALS
from deskpulse.schemas import LONG, build_schema
from deskpulse.sources.split import PartitionedTable
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sources.workspace import (
    new_scratch_path,
    temporary_scratch,
    write_with_metrics,
)


class RunningTotals:
    """Integer totals per `key`. The first measure is a row count; keys are dropped when it falls to 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        measure_schema: StructType = TOTALS,
        kept_versions: int | None = None,
    ):
        self.table = SnapshotTable(
            spark, path, build_schema(key, measure_schema), kept_versions
        )
        self._key = key.names
        self._sums = measure_schema.names

    def add(self, version: int, deltas: DataFrame) -> None:
        """Apply `deltas`, unless `version` has already been applied."""
        self.table.replace(
            version, _apply_deltas(self.table.read(), deltas, self._key, self._sums)
        )

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)


class DailyTotals:
    """Running totals partitioned by each key's `day` number. Only changed partitions are rewritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        day: Column,
        kept_versions: int | None = None,
    ):
        self.table = PartitionedTable(
            spark, path, build_schema(key, TOTALS, day=LONG), "day", kept_versions
        )
        self._key, self._day = [*key.names, "day"], day

    def add(self, version: int, deltas: DataFrame) -> None:
        """Apply `deltas` (one row per key), unless `version` has already been applied."""
        nonzero_deltas = deltas.filter(
            reduce(or_, (F.col(name) != 0 for name in TOTALS.names))
        )
        with temporary_scratch(self.table.spark):
            scratch_path = new_scratch_path(self.table.spark, "differences")
            nonzero_deltas, metrics = write_with_metrics(
                nonzero_deltas.withColumn("day", self._day),
                scratch_path,
                days=F.collect_set("day"),
            )
            totals = _apply_deltas(
                self.table.read(metrics["days"]),
                nonzero_deltas,
                self._key,
                TOTALS.names,
            )
            self.table.replace(version, totals, metrics["days"])

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version=version).drop("day")


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, key: list[str], measure_cols: list[str]
) -> DataFrame:
    combined_df = totals.unionByName(deltas.select(totals.columns))
    return (
        combined_df.groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .filter(F.col(measure_cols[0]) > 0)
    )
