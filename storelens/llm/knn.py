"""Exact top-k search by inner product, implemented as a Voronoi kNN join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce",
2012. Inner products reduce to distances once all vectors are mapped onto one sphere: data vectors
by adding a coordinate and queries by scaling. Both transforms preserve the ranking.

1. Assign queries and data to the cell of their nearest pivot, and compute per-cell statistics.
2. From those alone, derive a search radius per cell that covers all its queries' top-k neighbours.
3. Cluster nearby cells into groups. Replicate a data row only to groups whose radii cover it.
4. Search each group exactly, in tiles of bounded size, and merge the per-tile results.

Pruning depends on the data. Clustered vectors are replicated to few groups. Uniformly distributed,
high-dimensional ones go to all groups, so the join degrades to a block nested-loop join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from storelens.llm.columns import array_literal
from storelens.llm.workers import lengths_to_offsets, ship_library
from storelens.sources.scratch import write_scratch_table

MAX_PIVOTS, MIN_GROUPS = 1024, 8
TILE_ROWS = 16_384
# Rows per matrix product, which keeps the largest matrix at a few megabytes.
_CHUNK_ROWS = 64
# Distances on the unit sphere are accurate to about 1e-8, so bounds widened by this are safe.
_DISTANCE_TOLERANCE = 1e-6
_POINT_SCHEMA = "row long, id long, vector array<long>"


def quantise_vector(vector: Column | str, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if x is null, non-finite or too large."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantise_component)


@dataclass(frozen=True)
class UnitSphereTransform:
    """Maps vectors to the unit sphere so that a higher inner product is a shorter distance."""

    dimensions: int
    longest: float

    def place(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        """Project vectors onto the sphere. A zero query maps to the origin, equidistant from all."""
        matrix = _to_matrix(vectors, self.dimensions).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        scale = np.maximum(norms if as_queries else self.longest, 1)
        extra_coord = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))
        return np.hstack(
            [matrix / scale, 0 * extra_coord if as_queries else extra_coord]
        )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` integer-vector inner products as (query_id, rank, key, score).

    Candidates are all data rows except those with the query's own key. Ties go to the smaller key.
    If there are fewer than ``k`` candidates, all are returned. Neither input is deduplicated.
    Shorter vectors are zero-padded. A row is dropped if its key, its vector or any component is
    null, or if its squared norm is 2**62 or more, since a score could overflow a long. If either
    input is empty, so is the result. Other columns are ignored.

    A task holds about ``tile_rows`` queries and as many data rows. Lower it for very wide vectors.
    """
    grouped_queries, replicated_data = partition_by_pivots(
        queries, data, k, key_col, vector_col, tile_rows
    )
    query_tiles = _tile_counts(grouped_queries, tile_rows)
    data_tiles = _tile_counts(replicated_data, tile_rows)

    def group_by_tile(
        df: DataFrame, split_by: dict[str, Column], replicate_by: dict[str, Column]
    ):
        hashed_cols = {
            name: pmod(xxhash64("row"), count) for name, count in split_by.items()
        }
        exploded_cols = {
            name: explode(sequence(lit(0), count - 1))
            for name, count in replicate_by.items()
        }
        return df.withColumns(hashed_cols | exploded_cols).groupBy(
            "group", "query_tile", "data_tile"
        )

    left = group_by_tile(
        grouped_queries, {"query_tile": query_tiles}, {"data_tile": data_tiles}
    )
    right = group_by_tile(
        replicated_data, {"data_tile": data_tiles}, {"query_tile": query_tiles}
    )
    candidates_df = left.cogroup(right).applyInArrow(
        lambda query_tile, data_tile: _tile_top_k(query_tile, data_tile, k),
        "row long, query_id long, id long, score long",
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "id"))
    ranked_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("id").alias(key_col), "score")


def partition_by_pivots(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "vector",
    queries_per_group: int = TILE_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group`` and replicate each data row to every group that may need it.

    Only the pivots (at most ``MAX_PIVOTS``) and k + 2 values per pivot are collected to the driver.
    """
    ship_library(data.sparkSession)
    broadcast = data.sparkSession.sparkContext.broadcast
    queries = _filter_valid_vectors(queries, key_col, vector_col)
    data = _filter_valid_vectors(data, key_col, vector_col)
    num_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_norm, data_dim = data.agg(F.max("length"), F.max(F.size("vector"))).first()
    if not num_queries or max_norm is None:
        output_exprs = "0L AS row", "id", "vector", "0 AS group"
        return queries.limit(0).selectExpr(*output_exprs), data.limit(0).selectExpr(
            *output_exprs
        )

    sphere = UnitSphereTransform(max(query_dim, data_dim), max_norm)
    num_pivots = min(math.isqrt(num_queries), MAX_PIVOTS)
    pivots_df = (
        queries.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(num_pivots)
    )
    pivots = broadcast(
        sphere.place(pivots_df.toArrow()["vector"].combine_chunks(), as_queries=True)
    )
    queries = write_scratch_table(
        _assign_nearest_pivot(queries, sphere, pivots, as_queries=True), "queries"
    )
    data = write_scratch_table(
        _assign_nearest_pivot(data, sphere, pivots, as_queries=False), "vectors"
    )
    search_radii = _compute_search_radii(queries, data, pivots.value, k)
    cell_to_group = _cluster_pivots(
        pivots.value, max(math.ceil(num_queries / queries_per_group), MIN_GROUPS)
    )

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        membership = np.eye(cell_to_group.max() + 1, dtype=np.float32)[cell_to_group]
        for batch in _slice_batches(batches):
            points = sphere.place(batch["vector"], as_queries=False)
            group_mask = (
                _pairwise_distances(points, pivots.value) <= search_radii
            ) @ membership > 0
            group_ids = np.nonzero(group_mask)[1].astype(np.int32)
            group_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(group_mask.sum(axis=1)), group_ids
            )
            yield batch.append_column("groups", group_lists)

    query_group = array_literal(cell_to_group.tolist(), "array<int>")[col("cell")]
    assigned_df = data.drop("cell", "distance").mapInArrow(
        assign_groups, f"{_POINT_SCHEMA}, groups array<int>"
    )
    return (
        queries.withColumn("group", query_group).drop("cell", "distance"),
        assigned_df.withColumn("group", explode("groups")).drop("groups"),
    )


def _cluster_pivots(pivots: np.ndarray, num_groups: int) -> np.ndarray:
    """Pick group centres by farthest-first traversal and assign each pivot to the nearest one."""
    distances = _pairwise_distances(pivots, pivots)
    centres = [0]
    while len(centres) < min(num_groups, len(pivots)):
        centres.append(distances[centres].min(axis=0).argmax())
    return distances[centres].argmin(axis=0)


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(col(key_col).cast("long"), col(vector_col).cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm_df = typed_df.toDF("id", "vector").withColumn(
        "length", sqrt(squared_norm)
    )
    return with_norm_df.filter(col("id").isNotNull() & (col("length") < 2.0**31))


def _assign_nearest_pivot(
    df: DataFrame, sphere: UnitSphereTransform, pivots: Broadcast, as_queries: bool
) -> DataFrame:
    """Add a unique row ID, the nearest pivot and the distance to that pivot."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            distances = _pairwise_distances(
                sphere.place(batch["vector"], as_queries), pivots.value
            )
            batch = batch.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    indexed_df = df.select(monotonically_increasing_id().alias("row"), "id", "vector")
    return indexed_df.mapInArrow(
        assign_cells, f"{_POINT_SCHEMA}, cell int, distance double"
    )


def _compute_search_radii(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return an upper bound on the distance from each pivot to its queries' top-k neighbours.

    Suppose k + 1 distinct keys lie within w of the pivot, and its queries within r. Then each query
    has k candidates within w + r of itself, so its top-k neighbours are within w + 2r of the pivot.
    """
    radii = np.full(len(pivots), np.nan)
    for cell, radius in queries.groupBy("cell").agg(F.max("distance")).collect():
        radii[cell] = radius
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    ranked_df = data.select("id", "cell", "distance", distance_rank.alias("place"))
    nearest_rows = {
        row.id: row for row in ranked_df.filter(col("place") <= k + 1).collect()
    }.values()
    if len(nearest_rows) <= k:
        return radii + np.inf
    cells = [row.cell for row in nearest_rows]
    distances = [row.distance for row in nearest_rows]
    upper_bounds = _pairwise_distances(pivots, pivots)[:, cells] + distances
    return np.partition(upper_bounds, k, axis=1)[:, k] + 2 * radii + _DISTANCE_TOLERANCE


def _tile_counts(df: DataFrame, tile_rows: int) -> Column:
    """Return the tile count for each row's group, so tiles stay small even for skewed groups."""
    counts = [1] * MAX_PIVOTS
    for group, size in df.groupBy("group").count().collect():
        counts[group] = math.ceil(size / tile_rows)
    return array_literal(counts, "array<long>")[col("group")]


def _tile_top_k(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the k highest-scoring data rows for each query in a tile."""
    data = data.sort_by("id")
    data_ids = data["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    row_ids = queries["row"].to_numpy()
    data_matrix = _to_matrix(data["vector"].combine_chunks())
    query_matrix = _to_matrix(queries["vector"].combine_chunks(), data_matrix.shape[1])[
        :, : data_matrix.shape[1]
    ]
    # Doubles multiply far faster than integers, and are exact below 2**53.
    if (
        math.prod(
            np.linalg.norm(m, axis=1).max(initial=0)
            for m in (query_matrix, data_matrix)
        )
        < 2**52
    ):
        query_matrix, data_matrix = query_matrix.astype(float), data_matrix.astype(
            float
        )
    masked_score = -(2**63)
    results = [np.empty((4, 0), np.int64)]
    for start in range(0, len(row_ids), _CHUNK_ROWS):
        idx = np.arange(start, min(start + _CHUNK_ROWS, len(row_ids)))
        scores = query_matrix[idx] @ data_matrix.T
        scores[query_ids[idx, None] == data_ids] = masked_score
        for _ in range(min(k, len(data_ids))):
            best = idx - start, scores.argmax(axis=1)
            matches = np.stack(
                [
                    row_ids[idx],
                    query_ids[idx],
                    data_ids[best[1]],
                    scores[best].astype(np.int64),
                ]
            )
            results.append(matches[:, scores[best] > masked_score])
            scores[best] = masked_score
    return pa.table(list(np.hstack(results)), names=["row", "query_id", "id", "score"])


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1)
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ others.T, 0))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, 16 * _CHUNK_ROWS)
            for start in range(0, len(batch), 16 * _CHUNK_ROWS)
        )
