"""Skew-aware window functions over ordered rows.

`Window.partitionBy(key)` sends all rows of a key to one task. A timeline first samples its input to detect
skewed (heavy) keys. If there are none, it uses a standard window. Otherwise it materializes the input to
avoid recomputation and uses a standard window only for the non-skewed (light) keys. Each skewed key is
range-partitioned into blocks at sampled boundary rows, and the window runs within each block:

- Boundary rows are replicated to both adjacent blocks, so lag and lead never need to cross blocks.
- Running values are propagated across blocks using one summary row per block.

Boundaries use the full sort key, so a key can be split even if all of its rows share a timestamp.
Both strategies produce the same results.

The partition count scales with the input size to bound the number of rows each task sorts and aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, partialmethod
from operator import methodcaller
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskpulse.operators.joins import join_null_safe, get_source_size_bytes
from deskpulse.operators.skew import sample_block_rows
from deskpulse.session import get_small_task_partition_count
from deskpulse.sources.workspace import (
    materialize,
    new_scratch_path,
    write_with_metrics,
)

# A key with fewer sampled rows fills less than half a shuffle partition.
_MIN_BOUNDARIES = 8
_POSITIONS_PER_BLOCK = 2**32

SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `key` and sorted by `order`.

    Create a timeline with `of`, add columns with the `with_` methods, and read the result from `rows`.
    """

    frame: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @staticmethod
    def of(
        df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> "Timeline | SplitTimeline":
        """Build a timeline, splitting any skewed keys into blocks.

        `order` is ascending with nulls first. It must be unique within a key and end with a row id.
        """
        sort_key = F.struct(*order)
        num_partitions = get_small_task_partition_count(
            df.sparkSession, get_source_size_bytes(df)
        )
        boundaries, metrics = write_with_metrics(
            sample_block_rows(df.select(*key, *order), order[-1:], num_partitions)
            .groupBy(*key)
            .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
            .filter(F.size("_cuts") >= _MIN_BOUNDARIES),
            new_scratch_path(df.sparkSession, "cuts"),
            most_cuts=F.max(F.size("_cuts")),
        )
        if not metrics["most_cuts"]:
            return Timeline(_repartition_by_key(df, num_partitions, key), key, order)
        with_boundaries = join_null_safe(
            df, F.broadcast(boundaries.withColumn("_heavy", F.lit(True))), key
        )
        with_blocks = materialize(
            _assign_block(with_boundaries, sort_key, metrics["most_cuts"]), "timeline"
        )
        blocks = boundaries.select(
            *key, F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_block")
        )
        return SkewAwareTimeline(
            light=Timeline(
                _repartition_by_key(
                    with_blocks.filter(F.isnull("_heavy")).select(df.columns),
                    num_partitions,
                    key,
                ),
                key,
                order,
            ),
            heavy=BlockTimeline(
                with_blocks.filter("_heavy"), key, order, blocks, num_partitions
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a `transform` that processes each key independently. Non-skewed keys need no extra shuffle."""
        return transform(self.rows)

    def with_previous(self, name: str, value: Column | str) -> Self:
        """Add `value` from the previous row, or null for a key's first row."""
        return self._with(name, F.lag(value).over(self._window()))

    def with_next(self, name: str, value: Column | str) -> Self:
        """Add `value` from the next row, or null for a key's last row."""
        return self._with(name, F.lead(value).over(self._window()))

    def with_filled(self, name: str, value: Column, backward: bool = False) -> Self:
        """Add `value` with nulls forward-filled, or backward-filled if `backward` is set."""
        return self._with(
            name,
            F.last(value, ignorenulls=True).over(
                self._so_far(F.desc if backward else F.asc)
            ),
        )

    def with_row_number(self, name: str) -> Self:
        return self._with(name, F.count("*").over(self._so_far(F.asc)))

    def with_position(self, name: str) -> Self:
        """Add an increasing sequence number per key. Gaps are allowed, so no cross-block adjustment is needed."""
        return self.with_row_number(name)

    def _with(self, name: str, value: Column) -> Self:
        return replace(self, frame=self.frame.withColumn(name, value))

    def _window(self, direction: SortDirection = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*map(direction, self.order))

    def _so_far(self, direction: SortDirection) -> WindowSpec:
        return self._window(direction).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )


@dataclass(frozen=True)
class BlockTimeline(Timeline):
    """A timeline for skewed keys that evaluates windows per `_block`, then adjusts the results across blocks.

    `blocks` lists every block of every skewed key, so values also propagate through blocks that contribute none.
    The first window repartitions the rows into `partitions`, and later windows reuse that partitioning.
    """

    blocks: DataFrame
    partitions: int | None
    is_dealt: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_heavy", "_home", "_on_cut", "_block")

    def with_previous(self, name: str, value: Column | str) -> Self:
        return self._with_neighbour(name, F.lag(value), kept_copy=F.col("_home"))

    def with_next(self, name: str, value: Column | str) -> Self:
        return self._with_neighbour(name, F.lead(value), kept_copy=_last_block_index())

    def with_filled(self, name: str, value: Column, backward: bool = False) -> Self:
        direction, last_value_fn = (F.desc, F.min_by) if backward else (F.asc, F.max_by)
        non_null_df = self.frame.filter(value.isNotNull()).withColumns(
            {"_value": value, "_position": F.struct(*self.order)}
        )
        carryover = self._carried(
            non_null_df,
            last_value_fn("_value", "_position"),
            partial(F.last, ignorenulls=True),
            direction,
        )
        return (
            super()
            .with_filled(name, value, backward)
            ._continued(carryover, name, F.coalesce(name, "_carried"))
        )

    def with_row_number(self, name: str) -> Self:
        offsets = self._carried(self.frame, F.count("_heavy"), F.sum, F.asc)
        return (
            super()
            .with_row_number(name)
            ._continued(offsets, name, F.col(name) + F.zeroifnull("_carried"))
        )

    def with_position(self, name: str) -> Self:
        return self._with(
            name,
            F.col("_block") * _POSITIONS_PER_BLOCK
            + F.row_number().over(self._window()),
        )

    def _with(self, name: str, value: Column) -> Self:
        df = self.frame if self.is_dealt else self._by_block(self.frame)
        return replace(self, frame=df.withColumn(name, value), is_dealt=True)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return _repartition_by_key(df, self.partitions, [*self.key, "_block"])

    def _window(self, direction: SortDirection = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.key, "_block").orderBy(
            *map(direction, self.order)
        )

    def _with_neighbour(
        self, name: str, offset_expr: Column, kept_copy: Column
    ) -> Self:
        replicated_df = self.frame.withColumn(
            "_block", F.explode(F.sequence("_home", _last_block_index()))
        )
        windowed_df = self._by_block(replicated_df).withColumn(
            name, offset_expr.over(self._window())
        )
        return replace(
            self, frame=windowed_df.filter(F.col("_block") == kept_copy), is_dealt=True
        )

    def _carried(
        self,
        df: DataFrame,
        block_agg: Column,
        running_agg_fn: Callable[[str], Column],
        direction: SortDirection,
    ) -> DataFrame:
        """Compute `block_agg` per block, then apply `running_agg_fn` over the preceding blocks in `direction`.

        The result has about one row per sampled boundary.
        """
        preceding_window = (
            Window.partitionBy(*self.key)
            .orderBy(direction("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.unionByName(self.blocks, allowMissingColumns=True)
            .groupBy(*self.key, "_block")
            .agg(block_agg.alias("_total"))
            .select(
                *self.key,
                "_block",
                running_agg_fn("_total").over(preceding_window).alias("_carried")
            )
        )

    def _continued(self, carryover: DataFrame, name: str, merge_expr: Column) -> Self:
        joined_df = join_null_safe(
            self.frame, F.broadcast(carryover), [*self.key, "_block"]
        )
        return replace(
            self, frame=joined_df.withColumn(name, merge_expr).drop("_carried")
        )


@dataclass(frozen=True)
class SkewAwareTimeline:
    """A `Timeline`-compatible wrapper that applies each operation to both the non-skewed and the skewed keys."""

    light: Timeline
    heavy: BlockTimeline

    @property
    def rows(self) -> DataFrame:
        return self.per_key(lambda df: df)

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return self.light.per_key(transform).unionByName(self.heavy.per_key(transform))

    def _on_both(self, method_name: str, *args, **kwargs) -> Self:
        return SkewAwareTimeline(
            *map(methodcaller(method_name, *args, **kwargs), (self.light, self.heavy))
        )

    with_previous = partialmethod(_on_both, "with_previous")
    with_next = partialmethod(_on_both, "with_next")
    with_filled = partialmethod(_on_both, "with_filled")
    with_row_number = partialmethod(_on_both, "with_row_number")
    with_position = partialmethod(_on_both, "with_position")


def _repartition_by_key(
    df: DataFrame, num_partitions: int | None, key: Sequence[str]
) -> DataFrame:
    """Repartition by `key` if `num_partitions` is set. This replaces the shuffle a window over `key` would need."""
    return df.repartition(num_partitions, *key) if num_partitions else df


def _last_block_index() -> Column:
    """Return the last block a row belongs to. A boundary row ends its `_home` block and also starts the next."""
    return F.col("_home") + F.col("_on_cut").cast("int")


def _assign_block(df: DataFrame, sort_key: Column, max_boundaries: int) -> DataFrame:
    """Replace the sorted `_cuts` array with the row's block index: the number of boundaries before it.

    The binary search is unrolled so that it runs in generated code, which reads the broadcast
    array in place instead of copying it into every row.
    """
    df = df.withColumn("_passed", F.lit(0))
    block_index = F.col("_passed")
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = block_index + 2**bit
        is_before = F.try_element_at("_cuts", candidate_index) < sort_key
        df = df.withColumn(
            "_passed", F.when(is_before, candidate_index).otherwise(block_index)
        )
    is_boundary = F.get("_cuts", block_index).eqNullSafe(sort_key)
    assignment = F.struct(
        block_index.alias("_home"),
        block_index.alias("_block"),
        is_boundary.alias("_on_cut"),
    )
    # Passing the result through a generator prevents the optimizer from inlining the search into downstream predicates.
    return df.select("*", F.inline(F.array(assignment))).drop("_cuts", "_passed")
