"""Approximate cosine nearest neighbour search using Gaussian random projections (Sun et al., 2014).

Gaussians are 2-stable: over ``m`` projections, the squared projected distance of two vectors is
their true squared distance times a chi-square variable with ``m`` degrees of freedom. Each query
therefore reads candidates from a kd-tree in order of projected distance, scores them on the full
vectors, and stops early once a chi-square test shows that its top k is unlikely to improve.

The top-level tree is fitted on a sample and partitions the vectors into cells, each with its own
local index. A query searches its own cell first, then only the cells the test cannot rule out.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.kd_tree import KdIndex, KdTree, compute_tree_depth
from kerbside.llm.support.search import (
    prune_candidates,
    deduplicate_points,
    rank_top_k,
    search_in_tiles,
)
from kerbside.sources.scratch import materialize, materialize_all

_RESULT_SCHEMA = "query_id long, id long, score double"
_SAMPLE_PER_CELL = 256
# Cosines this close to 1 are indistinguishable from it, so this sets a minimum search radius.
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse chi-square CDF by bisection on the CDF's power series."""

    def cdf(x: float) -> float:
        powers = (degrees_of_freedom / 2 + j for j in range(int(x) + 60))
        return sum(
            math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    projections: int = 12,
    confidence: float = 0.97,
    cell_points: int = 16_384,
    max_sample: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, the id and ``score``.

    Each true neighbour is found with probability at least ``confidence``. Scores are exact cosine
    similarities, ties are broken by ascending id, and a query never matches its own id. If there
    are fewer than ``k`` candidates, all are returned. Every vector is indexed; at most
    ``max_sample`` are collected to the driver to fit the top-level tree.

    Rows are deduplicated by id. Null ids are dropped, as are vectors that are null, zero, not of
    the most common dimension, or contain a null or non-finite value.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    valid_vector = _valid_vector_or_null(F.col(vector_column))
    points, query_points = materialize_all(
        prune_candidates(deduplicate_points(vectors, id_column, valid_vector), k),
        deduplicate_points(queries, id_column, valid_vector),
    )
    dim_counts = points.groupBy(F.size("point").alias("length")).count()
    dim, n_points = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    points, query_points = (
        df.filter(F.size("point") == dim) for df in (points, query_points)
    )

    projection_matrix = np.random.default_rng(seed).standard_normal((dim, projections))
    depth = min(
        compute_tree_depth(n_points, cell_points), compute_tree_depth(max_sample, 8)
    )
    sample = points.orderBy(F.xxhash64("id"), "id").limit(
        min(_SAMPLE_PER_CELL << depth, max_sample)
    )
    top_tree = KdTree.fit(
        _unit_vectors(sample.toArrow(), dim) @ projection_matrix, depth
    )
    searcher = _CosineSearcher(
        projection_matrix, top_tree, chi_square_quantile(confidence, projections), k
    )

    query_points = query_points.withColumn("floor", F.lit(-math.inf))
    points, query_points = materialize_all(
        *(searcher.in_home_cells(df) for df in (points, query_points))
    )
    matches = search_in_tiles(
        points, query_points, searcher.tile, _RESULT_SCHEMA, 2 * cell_points
    )
    if depth:
        matches = materialize(rank_top_k(matches, F.desc("score"), k))
        min_scores = matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        query_points = (
            query_points.drop("floor")
            .join(min_scores, "id", "left")
            .fillna({"floor": -math.inf})
        )
        replicated_queries = materialize(
            query_points.mapInArrow(searcher.to_other_cells, query_points.schema)
        )
        other_cell_matches = search_in_tiles(
            points, replicated_queries, searcher.tile, _RESULT_SCHEMA, 2 * cell_points
        )
        matches = matches.drop("rank").union(other_cell_matches)
    nearest = rank_top_k(matches, F.desc("score"), k)
    return nearest.select("query_id", "rank", F.col("id").alias(id_column), "score")


@dataclass(frozen=True)
class _CosineSearcher:
    """Executor-side search logic. The ``floor`` column holds a query's kth best cosine so far."""

    matrix: np.ndarray
    top: KdTree
    quantile: float
    k: int

    def reach(self, min_score: float) -> float:
        """Return the squared projected distance beyond which the search can stop."""
        return self.quantile * (2 - 2 * min_score + _ROUNDING_TOLERANCE)

    def project(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = _unit_vectors(rows, len(self.matrix))
        return unit_vectors, unit_vectors @ self.matrix

    def in_home_cells(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("long")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(
                self.top.leaf_of(self.project(pa.table({"point": points}))[1])
            )

        return df.withColumn("block", assign_cell("point"))

    def to_other_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned_cells = batch["block"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            block_field_index = batch.schema.get_field_index("block")
            for row, projected_query in enumerate(self.project(batch)[1]):
                cells = self.top.leaves_within(
                    projected_query, self.reach(min_scores[row])
                )
                cells = cells[cells != assigned_cells[row]]
                replicas = batch.take(np.full(len(cells), row))
                yield replicas.set_column(block_field_index, "block", pa.array(cells))

    def tile(self, points: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(points):
            points = points.sort_by("id")
            ids, (unit_vectors, projected) = points["id"].to_numpy(), self.project(
                points
            )
            index = KdIndex(projected)
            query_arrays = (
                queries["id"].to_numpy(),
                queries["floor"].to_numpy(),
                *self.project(queries),
            )
            for query_id, min_score, query_vector, projected_query in zip(
                *query_arrays
            ):
                top_rows = np.empty(0, np.int64)
                scores = np.empty(0)
                for rows, distances, lower_bound in index.nearest_first(
                    projected_query
                ):
                    rows = rows[
                        (distances <= self.reach(min_score)) & (ids[rows] != query_id)
                    ]
                    cosines = (
                        (unit_vectors.take(rows, axis=0) * query_vector)
                        .sum(axis=1)
                        .clip(-1, 1)
                    )
                    top_rows = np.concatenate([top_rows, rows[cosines >= min_score]])
                    scores = np.concatenate([scores, cosines[cosines >= min_score]])
                    order = np.lexsort((top_rows, -scores))[: self.k]
                    top_rows, scores = top_rows[order], scores[order]
                    min_score = scores[-1] if len(top_rows) == self.k else min_score
                    if lower_bound > self.reach(min_score):
                        break
                results.append(
                    (np.full(len(top_rows), query_id), ids[top_rows], scores)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
        )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _unit_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    values = pa.chunked_array(rows["point"]).combine_chunks().flatten()
    vectors = values.to_numpy().astype(np.float64).reshape(-1, dim)
    # Scale by the largest absolute component first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
