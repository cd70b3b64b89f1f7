"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation, which is combined map-side, and a join, whose skewed partitions Spark splits, so no
task receives all the neighbours of a high-degree node. Each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tasks import materialize_with_stats
from deskpulse.operators.joins import join_null_safe


def connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return each `node` and its `component` (the smallest reachable node), omitting those smallest nodes themselves.

    The two columns of `edges` are the endpoints, in either order. Self-loops and edges with a null endpoint are
    ignored. `n_edges` is only used to size the writes; the edge count never grows between steps.
    """
    src, dst = (edges[i] for i in range(2))
    edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    node = F.col("node")
    lower = F.col("lower")
    least = F.col("least")
    while True:
        large_star = join_null_safe(
            edges, _min_neighbours(edges).toDF("lower", "least"), ["lower"]
        ).select(
            "node",
            F.coalesce(least, lower).alias("lower"),
            least.isNotNull().alias("moved"),
        )
        small_star = (
            join_null_safe(large_star, _min_neighbours(large_star), ["node"])
            .groupBy(
                F.when(lower == least, node).otherwise(lower).alias("node"),
                least.alias("lower"),
            )
            .agg(F.bool_or(F.col("moved") | (lower != least)).alias("moved"))
        )
        edges, stats = materialize_with_stats(
            small_star, "stars", n_edges, moved=F.count_if("moved")
        )
        if not stats["moved"]:
            return edges.select("node", lower.alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))
