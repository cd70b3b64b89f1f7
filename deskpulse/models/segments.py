"""Agent segmentation by k-means clustering on speed and resolution rate.

Initial centroids come from a fixed-size density grid of the agents. Unlike random sampling,
this doesn't depend on how the data is partitioned, so the clusters are reproducible.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.measures import to_minutes
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

_AXES = ("rate_axis", "speed_axis")

# The grid has at most 129 x 129 cells. Agents beyond four standard deviations are clipped to the edge cells.
_CELLS_PER_DEVIATION = 16
_MAX_CELL_INDEX = 64

_RESTARTS = 12
_GRID_STEPS = 60
_CONVERGENCE_SHARE = 0.995
_MIN_STDDEV = 1e-9


def segment_agents(
    facts: DataFrame, n_segments: int = 4, min_interactions: int = 20
) -> DataFrame:
    """Assign a `segment` to each agent with at least `min_interactions` interactions of positive duration.

    Segments are numbered in ascending order of their initial centroid's resolution rate.
    """
    features = dict(zip(_AXES, (F.col("resolution_rate"), F.log("typical_minutes"))))
    profiles_df, metrics = write_with_metrics(
        _build_agent_profiles(facts, min_interactions),
        new_scratch_path(facts.sparkSession, "agent-profiles"),
        agents=F.count("*"),
        **{f"{axis}_mean": F.avg(value) for axis, value in features.items()},
        **{f"{axis}_spread": F.stddev_pop(value) for axis, value in features.items()},
    )
    if not metrics["agents"]:
        return profiles_df.withColumn("segment", F.lit(0))

    def standardise(axis: str) -> Column:
        stddev = metrics[f"{axis}_spread"]
        return (
            (features[axis] - metrics[f"{axis}_mean"]) / stddev
            if stddev > _MIN_STDDEV
            else F.lit(0.0)
        )

    points_df = profiles_df.withColumns({axis: standardise(axis) for axis in _AXES})
    centroids = _refine_centroids(points_df, _init_centroids(points_df, n_segments))
    return points_df.select(
        *profiles_df.columns, _nearest_centroid(centroids).alias("segment")
    )


def _build_agent_profiles(facts: DataFrame, min_interactions: int) -> DataFrame:
    return (
        facts.filter("duration_seconds > 0")
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("timed"),
            (F.count_if("resolved") / F.count("*")).alias("resolution_rate"),
            F.exp(F.avg(F.log(to_minutes(F.col("duration_seconds"))))).alias(
                "typical_minutes"
            ),
        )
        .filter(F.col("timed") >= min_interactions)
        .drop("timed")
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    squared_distances = F.array(
        *(
            sum(
                (F.col(axis) - float(value)) ** 2
                for axis, value in zip(_AXES, centroid)
            )
            for centroid in centroids
        )
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    ).cast("int")


def _refine_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all agents until nearly all cluster assignments stop changing."""
    previous_centroids = None
    while True:
        segment = _nearest_centroid(centroids)
        is_unchanged = (
            F.lit(False)
            if previous_centroids is None
            else segment == _nearest_centroid(previous_centroids)
        )
        clusters = (
            points_df.groupBy(segment.alias("segment"))
            .agg(
                F.count("*").alias("agents"),
                F.count_if(is_unchanged).alias("stayed"),
                F.array(*map(F.avg, _AXES)).alias("mean"),
            )
            .collect()
        )
        if sum(cluster.stayed for cluster in clusters) >= _CONVERGENCE_SHARE * sum(
            cluster.agents for cluster in clusters
        ):
            return previous_centroids
        previous_centroids = centroids
        centroids = centroids.copy()
        for cluster in clusters:
            centroids[cluster.segment] = cluster.mean


def _init_centroids(points_df: DataFrame, n_segments: int) -> np.ndarray:
    """Run weighted k-means++ on the grid several times and return the centroids with the lowest inertia."""
    max_index = F.lit(_MAX_CELL_INDEX)
    cell_indices = [
        F.greatest(
            -max_index, F.least(F.floor(F.col(axis) * _CELLS_PER_DEVIATION), max_index)
        )
        for axis in _AXES
    ]
    grid = np.array(
        sorted(
            points_df.groupBy(cell_indices)
            .agg(F.count("*"), *map(F.avg, _AXES))
            .collect()
        ),
        dtype=float,
    )
    weights = grid[:, len(_AXES)]
    cell_means = grid[:, -len(_AXES) :]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = cell_means[:0]
        sampling_weights = weights
        while len(centroids) < n_segments and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_GRID_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            for index in np.unique(labels):
                centroids[index] = np.average(
                    cell_means[labels == index],
                    axis=0,
                    weights=weights[labels == index],
                )
        return centroids

    best_centroids = min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best_centroids[np.argsort(best_centroids[:, 0], kind="stable")]


def cluster_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four segments by speed and resolution rate, to target coaching."""
    return segment_agents(Dataset(spark, data_dir).facts())
