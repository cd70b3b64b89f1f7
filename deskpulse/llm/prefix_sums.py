"""Global prefix sums, computed in two passes without an unpartitioned window."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tasks import lengths_to_offsets
from deskpulse.sources.workspace import materialize


def to_global_prefix_sums(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Convert `position` from a per-partition exclusive prefix sum of `weight` to a global one.

    Also returns the total weight. Rows are first materialized with their partition id, so both passes see the same
    data even if tasks are retried. Only one total per partition is collected and broadcast.
    """
    staged_df = materialize(df.withColumn("partition", F.spark_partition_id()), label)
    totals = (
        staged_df.groupBy("partition")
        .agg(F.sum("weight").alias("total"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = lengths_to_offsets(totals["total"].to_numpy())
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"partition": totals["partition"], "base": offsets[:-1]})
    )
    result_df = staged_df.join(F.broadcast(offsets_df), "partition").withColumn(
        "position", F.col("base") + F.col("position")
    )
    return result_df.select(*df.columns), int(offsets[-1])
