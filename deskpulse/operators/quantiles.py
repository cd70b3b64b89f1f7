"""Exact quantiles of integer seconds, computed from a histogram to avoid sorting the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the occurrences (`frequency`) of each non-null value of `value_col` per group."""
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def compute_exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute the named nearest-rank percentiles per group from the output of `build_histogram`.

    Each result is the value at rank ceil(percentile * n / 100). The window runs over the histogram,
    whose size depends on the value range rather than the input row count. `extra_aggs` are
    additional aggregates over the histogram.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("frequency").over(cumulative_window),
            "_all": F.sum("frequency").over(group_window),
        }
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_all") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(*percentile_aggs, *extra_aggs)
