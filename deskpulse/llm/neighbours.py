"""Approximate nearest neighbours by Euclidean distance, with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook, and the pair of centroids identifies the vector's cell. A
query uses a heap to probe cells in order of its summed distance to their two centroids. Entries in those cells are
reranked by exact distance. The number of cells to probe depends on the data, so it is tuned against brute force.

The index is a materialized table. Cells are assigned to blocks of roughly equal size, with large cells split across
several, and each query is routed to its cells' blocks. A task holds one block in memory while streaming its queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.tasks import (
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    ship_library,
)
from deskpulse.llm.words import mix64
from deskpulse.session import SHUFFLE_PARTITIONS
from deskpulse.sources.workspace import materialize

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"
_ENTRIES_PER_CELL = 32
_MIN_BLOCK_ROWS = 128
_MAX_CENTROIDS = 1024
_DISTANCES_PER_BATCH = 2**21
_QUERIES_PER_BATCH = 64
_LLOYD_STEPS = 12


@dataclass(frozen=True)
class Grid:
    """The two codebooks and the entry count of each cell (at most 2^20 cells)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    block_rows: int

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = (
            distances.argmin(axis=1) for distances in self._to_centroids(vectors)
        )
        return first_codes * len(self.codebooks[1]) + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield non-empty cells, nearest first. A centroid pair is pushed when its predecessor is popped."""
        half_distances = [distances[0] for distances in self._to_centroids(query[None])]
        first_codes, second_codes = (
            np.argsort(distances, kind="stable").tolist()
            for distances in half_distances
        )
        first_distances, second_distances = (
            np.sort(distances).tolist() for distances in half_distances
        )
        heap = [(first_distances[0] + second_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            if self.sizes[
                cell := first_codes[row] * len(second_codes) + second_codes[column]
            ]:
                yield cell
            if column == 0 and row + 1 < len(first_codes):
                heapq.heappush(
                    heap, (first_distances[row + 1] + second_distances[0], row + 1, 0)
                )
            if column + 1 < len(second_codes):
                heapq.heappush(
                    heap,
                    (
                        first_distances[row] + second_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )

    def visits(
        self, query: np.ndarray, n_cells: int, min_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks and cells to probe for a query, sorted by block."""
        cells, n_entries = [], 0
        for cell in self.traverse(query):
            if len(cells) >= n_cells and n_entries >= min_entries:
                break
            cells.append(cell)
            n_entries += self.sizes[cell]
        cells = np.sort(np.array(cells, np.int64))
        first = self.bounds[cells] // self.block_rows
        last = (self.bounds[cells + 1] - 1) // self.block_rows
        return concat_ranges(first, last - first + 1), np.repeat(
            cells, last - first + 1
        )

    def blocks(self, cells: np.ndarray, vec_ids: np.ndarray) -> np.ndarray:
        """Assign each entry to a block by hashing its id to an offset within its cell's range."""
        return (
            self.bounds[cells]
            + (mix64(vec_ids) >> 1).view(np.int64) % self.sizes[cells]
        ) // self.block_rows

    def _to_centroids(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.hsplit(vectors, [self.codebooks[0].shape[1]])
        return [
            _squared_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` is a materialized table of vec_id, vector and cell."""

    grid: Grid
    entries: DataFrame


def build_index(
    embeddings: DataFrame, sample_rows: int = 20_000, block_rows: int = 8192
) -> MultiIndex:
    """Index every valid row of `embeddings` (vec_id, embedding), fitting the codebooks on at most `sample_rows` rows.

    A row is invalid if its id or vector is null, or the vector is zero, has a null or non-finite component or is not
    of the most common length. Valid rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and the index may be empty. A small index uses blocks smaller than `block_rows`, so that it is
    distributed across all tasks.
    """
    spark = embeddings.sparkSession
    valid_df = _filter_valid_embeddings(embeddings)
    most_common = (
        valid_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, n_rows = most_common or (0, 0)
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample = _to_matrix(_sample(valid_df, n_rows, sample_rows)["vector"], dimensions)
    n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 2, _MAX_CENTROIDS)
    codebooks = tuple(
        _fit_k_means(half, n_centroids) for half in np.hsplit(sample, [dimensions // 2])
    )
    sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    block_rows = min(
        block_rows,
        max(n_rows // int(spark.conf.get(SHUFFLE_PARTITIONS)) + 1, _MIN_BLOCK_ROWS),
    )

    ship_library(spark)
    broadcast_grid = spark.sparkContext.broadcast(
        Grid(codebooks, sizes[:0], block_rows)
    )

    @F.arrow_udf("long")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(broadcast_grid.value.cells(_to_matrix(vectors, dimensions)))

    entries = materialize(
        _deduplicate_by_id(valid_df).withColumn("cell", assign_cells("vector")), "index"
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(Grid(codebooks, sizes, block_rows), entries)


def estimate_cells_for_recall(
    index: MultiIndex, k: int = 10, recall: float = 0.97, sample_rows: int = 256
) -> int:
    """Estimate how many cells to probe to reach `recall`, by brute-force search for at most `sample_rows` entries."""
    dimensions = index.grid.dimensions
    sample = _sample(index.entries, int(index.grid.sizes.sum()), sample_rows)
    sample_ids = sample["vec_id"].to_numpy()
    sample_vectors = _to_matrix(sample["vector"], dimensions)
    broadcast_sample = index.entries.sparkSession.sparkContext.broadcast(
        (sample_ids, sample_vectors)
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries = broadcast_sample.value
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            entries = _to_matrix(batch["vector"], dimensions)
            rows, nearest, distances = _find_k_nearest(
                queries, entries, vec_ids, query_ids[:, None] != vec_ids, k
            )
            cells = batch["cell"].take(nearest)
            yield pa.record_batch(
                {
                    "query_id": rows,
                    "vec_id": vec_ids[nearest],
                    "distance": distances,
                    "cell": cells,
                }
            )

    ground_truth = (
        _top_k_per_query(
            map_batches(
                index.entries, brute_force_search, f"{_NEIGHBOURS_SCHEMA}, cell long"
            ),
            k,
        )
        .toArrow()
        .to_pandas()
    )
    depths = []
    for row, cells in ground_truth.groupby("query_id")["cell"]:
        remaining_by_cell = cells.value_counts().to_dict()
        for depth, cell in enumerate(index.grid.traverse(sample_vectors[row]), 1):
            depths += [depth] * remaining_by_cell.pop(cell, 0)
            if not remaining_by_cell:
                break
    return int(np.quantile(depths, recall, method="higher")) if depths else 1


def search(
    index: MultiIndex, queries: DataFrame, n_cells: int, k: int = 10
) -> DataFrame:
    """Find the `k` nearest entries in each query's `n_cells` nearest cells.

    Returns query_id, rank (1-based), vec_id and distance. More cells are probed if there are too few candidates, so a
    query gets fewer than `k` results only if the index is too small. A query never matches its own id. Distances are
    exact, in double precision, and ties are broken by the smaller vec_id. Queries are validated and deduplicated as in
    `build_index`, so invalid queries return no results.
    """
    spark = queries.sparkSession
    dimensions = index.grid.dimensions
    broadcast_grid = spark.sparkContext.broadcast(index.grid)

    def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["vector"], dimensions)):
                blocks, cells = broadcast_grid.value.visits(query, n_cells, k + 1)
                blocks, counts = np.unique(blocks, return_counts=True)
                probes = batch.take(np.full(len(blocks), row))
                probes = probes.append_column(
                    "cells", pa.ListArray.from_arrays(lengths_to_offsets(counts), cells)
                )
                yield probes.append_column("block", pa.array(blocks))

    @F.arrow_udf("long")
    def assign_blocks(cells: pa.Array, vec_ids: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_grid.value.blocks(cells.to_numpy(), vec_ids.to_numpy())
        )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_block, entries = None, None
        for (block, is_query), runs in groupby(
            _split_into_runs(batches), lambda run: (run["block"][0], run["is_query"][0])
        ):
            if not is_query.as_py():
                loaded_block = block
                entries = pa.concat_batches(list(runs))
            elif block == loaded_block:
                yield from _rerank_block(entries, runs, dimensions, k)

    queries = _deduplicate_by_id(
        _filter_valid_embeddings(queries).where(F.size("vector") == dimensions)
    )
    probes_df = map_batches(
        queries,
        plan_probes,
        "vec_id long, vector array<double>, cells array<long>, block long",
    )
    entries_df = index.entries.select(
        "vec_id", "vector", F.array("cell"), assign_blocks("cell", "vec_id")
    )
    partitioned_df = (
        probes_df.withColumn("is_query", F.lit(True))
        .union(entries_df.withColumn("is_query", F.lit(False)))
        .repartitionById(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), F.col("block").cast("int")
        )
        .sortWithinPartitions("block", "is_query")
    )
    return _top_k_per_query(
        map_batches(partitioned_df, rerank, _NEIGHBOURS_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "distance")


def _rerank_block(
    entries: pa.RecordBatch, probes: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest neighbours among this block's entries in the cells it probes."""
    vec_ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimensions)
    cells, cell_indices = np.unique(
        entries["cells"].flatten().to_numpy(), return_inverse=True
    )
    for run in probes:
        for start in range(0, len(run), _QUERIES_PER_BATCH):
            batch = run.slice(start, _QUERIES_PER_BATCH)
            query_ids = batch["vec_id"].to_numpy()
            probe_mask = np.stack(
                [np.isin(cells, ids.values.to_numpy()) for ids in batch["cells"]]
            )[:, cell_indices]
            probed = np.flatnonzero(probe_mask.any(axis=0))
            candidate_mask = probe_mask[:, probed] & (
                query_ids[:, None] != vec_ids[probed]
            )
            queries = _to_matrix(batch["vector"], dimensions)
            rows, nearest, distances = _find_k_nearest(
                queries, vectors[probed], vec_ids[probed], candidate_mask, k
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[rows],
                    "vec_id": vec_ids[probed[nearest]],
                    "distance": distances,
                }
            )


def _find_k_nearest(
    queries: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for each query's `k` nearest vectors in `candidate_mask`.

    A matrix product shortlists candidates, with a tolerance for rounding error. Exact distances are then computed for
    each shortlisted pair.
    """
    estimates = np.where(candidate_mask, _squared_distances(queries, vectors), np.inf)
    cutoff = (
        np.partition(estimates, k - 1, axis=1)[:, k - 1]
        if k <= len(vectors)
        else np.full(len(queries), np.inf)
    )
    cutoff = cutoff + 1e-9 * (np.abs(cutoff) + np.square(queries).sum(axis=1))
    query_rows, vector_rows = np.nonzero(
        candidate_mask & ~(estimates > cutoff[:, None])
    )
    distances = np.empty(len(query_rows))
    batch_size = _DISTANCES_PER_BATCH // (vectors.shape[1] + 1)
    for start in range(0, len(query_rows), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(queries[query_rows[batch]] - vectors[vector_rows[batch]]).sum(
                axis=1
            )
        )
    order = np.lexsort((vec_ids[vector_rows], distances, query_rows))
    order = order[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < k
    ]
    return query_rows[order], vector_rows[order], distances[order]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample(df: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` rows by hash, prefiltering so each partition does not send `max_rows` to one task."""
    row_hash = F.xxhash64("vec_id", "vector")
    prefiltered_df = df.where(F.pmod(row_hash, F.lit(max(n_rows // max_rows, 1))) == 0)
    return prefiltered_df.orderBy(row_hash).limit(max_rows).toArrow()


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the `k` nearest candidates for each query.

    Spark also applies this limit before the shuffle, so each task sends at most `k` rows per query.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever `block` or `is_query` changes."""
    for batch in batches:
        keys = 2 * batch["block"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _fit_k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit k-means with Lloyd's algorithm, initialised from the first distinct points. Input is already shuffled."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[:n_centroids].copy()
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    for _ in range(_LLOYD_STEPS):
        nearest = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        for centroid in np.unique(nearest):
            centroids[centroid] = points[nearest == centroid].mean(axis=0)
    return centroids
