"""Weighted PageRank by power iteration with Anderson mixing.

A few nodes that link only to each other are enough to make plain power iteration take about fifty
iterations. Here each iteration starts from the combination of the last three iterates that minimises the residual.
"""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import join_dimension
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

# Ranks and residuals (per-node rank changes) from the last three iterations, newest first.
_RANK_COLUMNS = ("rank_0", "rank_1", "rank_2")
_RESIDUAL_COLUMNS = ("move_0", "move_1", "move_2")

# Only plain power iteration is guaranteed to converge, so mixing stops after this many iterations.
_MAX_ACCELERATED_ITERATIONS = 60

# Regularisation that keeps the Gram matrix invertible when residuals are collinear.
_RIDGE = 1e-10


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank over `edges_df` (source, target, weight), returning (node, weight_in, weight_out, score).

    Teleportation and the scores of dangling nodes are distributed uniformly. Scores sum to 1.
    Iteration stops once no score changes by more than `tolerance` times a node's teleportation mass,
    which bounds the relative error of every score by `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    scratch_path = new_scratch_path(edges_df.sparkSession, "pagerank")
    edges_df = write_table(edges_df, f"{scratch_path}/links")
    # Ranks are scaled to a mean of 1 until the final normalisation.
    state_df = _aggregate_node_weights(edges_df).withColumns(
        dict.fromkeys(_RANK_COLUMNS + _RESIDUAL_COLUMNS, F.lit(1.0))
    )
    metric_exprs = {
        "nodes": F.count("*"),
        "moved": F.max(F.abs(_RESIDUAL_COLUMNS[0])),
        "unspent": F.array(
            *(
                F.sum(F.when(F.col("weight_out") == 0, F.col(rank)).otherwise(0))
                for rank in _RANK_COLUMNS
            )
        ),
        "overlaps": F.array(
            *(
                F.array(
                    *(F.sum(F.col(left) * F.col(right)) for right in _RESIDUAL_COLUMNS)
                )
                for left in _RESIDUAL_COLUMNS
            )
        ),
    }
    for iteration in count():
        # Each iteration reads only the previous one's output, so alternate between two paths.
        state_df, metrics = write_with_metrics(
            state_df, f"{scratch_path}/ranks-{iteration % 2}", **metric_exprs
        )
        if not metrics["nodes"] or metrics["moved"] <= tolerance * (1 - damping):
            return state_df.select(
                "node",
                "weight_in",
                "weight_out",
                (F.col(_RANK_COLUMNS[0]) / metrics["nodes"]).alias("score"),
            )
        mixing_weights = (
            _solve_mixing_weights(np.array(metrics["overlaps"])[:iteration, :iteration])
            if 1 < iteration < _MAX_ACCELERATED_ITERATIONS
            else [1.0]
        )
        mixed_rank = sum(
            weight * F.col(rank) for weight, rank in zip(mixing_weights, _RANK_COLUMNS)
        )
        dangling_mass = sum(
            weight * total for weight, total in zip(mixing_weights, metrics["unspent"])
        )
        base_rank = 1 - damping + damping * dangling_mass / metrics["nodes"]
        state_df = _propagate_ranks(
            state_df.withColumn("start", mixed_rank), edges_df, damping, base_rank
        )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimise the combined residual's norm, given the residuals' Gram matrix."""
    weights = np.linalg.solve(
        gram_matrix + _RIDGE * np.diag(gram_matrix.diagonal()),
        np.ones(len(gram_matrix)),
    )
    return (weights / weights.sum()).tolist()


def _aggregate_node_weights(edges_df: DataFrame) -> DataFrame:
    outgoing_df = edges_df.select(
        F.col("source").alias("node"), F.col("weight").alias("weight_out")
    )
    incoming_df = edges_df.select(
        F.col("target").alias("node"), F.col("weight").alias("weight_in")
    )
    weight_sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    ]
    return (
        outgoing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(*weight_sums)
    )


def _propagate_ranks(
    state_df: DataFrame, edges_df: DataFrame, damping: float, base_rank: float
) -> DataFrame:
    rank_shares_df = state_df.select(
        F.col("node").alias("source"),
        F.try_divide("start", "weight_out").alias("share"),
    )
    contributions_df = join_dimension(
        edges_df, rank_shares_df, ["source"], row_id=["source", "target"]
    ).select(
        F.col("target").alias("node"),
        (F.col("share") * F.col("weight")).alias("inflow"),
    )
    new_rank = base_rank + damping * F.zeroifnull(F.sum("inflow"))
    shifted_history = [
        F.max(newer).alias(older)
        for names in (_RANK_COLUMNS, _RESIDUAL_COLUMNS)
        for newer, older in pairwise(names)
    ]
    return (
        state_df.unionByName(contributions_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("weight_in").alias("weight_in"),
            F.max("weight_out").alias("weight_out"),
            new_rank.alias(_RANK_COLUMNS[0]),
            (new_rank - F.max("start")).alias(_RESIDUAL_COLUMNS[0]),
            *shifted_history,
        )
    )
