"""Exact top-k search by inner product with no-random-access aggregation.

The method is NRA from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware"
(2001). Every dimension is a sorted list, scanned from the top for queries with a positive weight
and from the bottom otherwise. The scanned entries give lower and upper bounds on each vector's
score. Lower bounds are updated incrementally, and vectors whose upper bound is too low are pruned.
A query terminates once no other vector can enter its top k, and only those k are scored exactly.

Spark runs the search on tiles, each pairing a block of queries with a block of vectors, and merges
the per-tile results.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from wickline.llm.batches import expand_ranges
from wickline.llm.stages import settle

# Number of queries per scan of the lists, and per batch sharing one candidate set within a scan.
_READERS = 1024
_PANEL = 128
# Pruning copies the remaining candidates, so only prune when less than this fraction remains.
_WORTH_PRUNING = 0.75
# Scan depths, as fractions of list length, at which to check bounds. Dense vectors need deep scans.
_DEPTHS = (1 / 16, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
_LONG = np.iinfo(np.int64)
_WINNERS = "query_id long, vec_id long, score long, rough_score double"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each component.

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``(query_id, rank, vec_id, score)``.

    The score is the integer inner product of the quantized vectors, and ties go to the smaller id.
    Scores that overflow 64 bits are clamped to the long range. Shorter vectors are zero-padded.
    Rows with a null id or a vector that quantizes to null are dropped, and duplicate ids keep only
    the greatest vector. If either input is empty, so is the result. Other columns are ignored.
    Each task holds about ``block_rows`` queries and as many vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        _prepare_vectors(df, id_col, vector_col, scale) for df in (queries, vectors)
    )
    n_query_blocks, n_vector_blocks = (
        df.count() // block_rows + 1 for df in (queries, vectors)
    )
    tile_keys = ["query_block", "vector_block"]
    # Tiles are small but compute-heavy, so fix the partition count to avoid size-based coalescing.
    n_partitions = min(n_query_blocks * n_vector_blocks * 2, 1 << 16)
    query_side = _replicate_across_tiles(
        queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
    )
    vector_side = _replicate_across_tiles(
        vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
    )
    tile_results = (
        query_side.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(vector_side.repartition(n_partitions, *tile_keys).groupBy(*tile_keys))
        .applyInArrow(partial(_search_tile, k, skip_own_id), _WINNERS)
    )
    # rough_score only breaks ties between scores that were clamped to the long range.
    sort_keys = (desc("score"), desc("rough_score"), "vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(*sort_keys)
    ranked = tile_results.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension sorted lists over a block of vectors, supporting incremental scans.

    There is one descending list per dimension and one per negated dimension, so that all weights
    are non-negative. ``bottoms`` holds the minimum of each list.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        sort_indices = np.argsort(vectors, axis=0)
        values = np.take_along_axis(vectors, sort_indices, axis=0)
        self._owners = np.concatenate([sort_indices[::-1], sort_indices], axis=1)
        self._values = np.concatenate([values[::-1], -values], axis=1)
        self.bottoms = self._values[-1]

    def __len__(self) -> int:
        return len(self._values)

    def read(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan all lists in steps, yielding the depth and two matrices indexed by vector and list.

        The first holds each newly read value's offset above its list's minimum, and the second an
        upper bound on that offset for each unread value.
        """
        is_unread = np.ones(self._values.shape, bool)
        start = 0
        for depth in sorted(
            {max(int(fraction * len(self)), 1) for fraction in _DEPTHS}
        ):
            vector_indices = self._owners[start:depth]
            increments = np.zeros_like(self._values)
            np.put_along_axis(
                increments,
                vector_indices,
                self._values[start:depth] - self.bottoms,
                axis=0,
            )
            np.put_along_axis(is_unread, vector_indices, False, axis=0)
            yield depth, increments, is_unread * (
                self._values[min(depth, len(self) - 1)] - self.bottoms
            )
            start = depth


class QueryBatch:
    """A batch of active ``queries``, with score lower bounds for their shared ``candidates``."""

    def __init__(
        self,
        queries: np.ndarray,
        weights: np.ndarray,
        sorted_lists: SortedLists,
        k: int,
    ) -> None:
        self.queries = queries
        self.candidates = np.arange(len(sorted_lists))
        self._weights, self._k = weights, k
        self._lower = np.repeat(
            (weights[queries] @ sorted_lists.bottoms)[:, None],
            len(sorted_lists),
            axis=1,
        )

    def advance(
        self, increments: np.ndarray, slack: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one scan step and return the newly finished queries and their top-k indices."""
        weights = self._weights[self.queries]
        rows = np.arange(len(self.queries))
        if len(self.candidates) < len(increments):
            increments = increments[self.candidates]
            slack = slack[self.candidates]
        lower = self._lower
        lower += weights @ increments.T
        upper = weights @ slack.T
        upper += lower

        top_indices = np.zeros((self._k, len(rows)), np.int64)
        scores = np.zeros(top_indices.shape, lower.dtype)
        for rank in range(self._k):
            top_indices[rank] = last_index = lower.argmax(axis=1)
            scores[rank], lower[rows, last_index] = lower[rows, last_index], -np.inf
        lower[rows, top_indices] = scores
        is_candidate = upper >= scores[-1, :, None]
        # A tie with the k-th result goes to the lower vector index.
        upper[rows, top_indices] = -np.inf
        runner_up = upper.argmax(axis=1)
        runner_up_bound = upper[rows, runner_up]
        is_active = (runner_up_bound > scores[-1]) | (
            (runner_up_bound == scores[-1]) & (runner_up < last_index)
        )

        finished = self.queries[~is_active], self.candidates[top_indices.T[~is_active]]
        keep_mask = is_candidate[is_active].any(axis=0)
        self.queries = self.queries[is_active]
        self._lower = lower if is_active.all() else lower[is_active]
        if keep_mask.mean() < _WORTH_PRUNING:
            self.candidates = self.candidates[keep_mask]
            self._lower = self._lower.compress(keep_mask, axis=1)
        return finished


def search_block(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unordered row indices of each query's top ``k`` vectors, and its scan depth.

    Ties go to the lower row index. ``k`` must not exceed the number of vectors.
    """
    dtype = _select_exact_dtype(queries, vectors)
    sorted_lists = SortedLists(vectors.astype(dtype))
    queries = queries.astype(dtype)
    weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0)
    top_indices = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for scan_queries in _split_into_batches(np.arange(len(queries)), _READERS):
        batches = [
            QueryBatch(indices, weights, sorted_lists, k)
            for indices in _split_into_batches(scan_queries, _PANEL)
        ]
        for depth, increments, slack in sorted_lists.read():
            for batch in batches:
                finished, batch_top_indices = batch.advance(increments, slack)
                top_indices[finished], depths[finished] = batch_top_indices, depth
            if not (batches := [batch for batch in batches if len(batch.queries)]):
                break
    return top_indices, depths


def _split_into_batches(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(indices, range(size, len(indices), size))


def _split_by_magnitude(matrix: np.ndarray) -> list[np.ndarray]:
    """Split row indices into ordinary rows and those that may need slow, exact Python integers."""
    is_large = (
        np.abs(matrix.astype(float)).max(axis=1, initial=0) ** 2 * matrix.shape[1]
        >= 2**50
    )
    return [
        indices
        for indices in map(np.flatnonzero, (~is_large, is_large))
        if len(indices)
    ]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents all bounds and their differences exactly."""
    max_abs = np.abs(vectors.astype(float)).max(axis=0, initial=1)
    max_bound = (np.abs(queries.astype(float)) @ max_abs).max(
        initial=max_abs.max(initial=0)
    )
    return (
        np.float32 if max_bound < 2**23 else np.float64 if max_bound < 2**51 else object
    )


def _search_tile(
    k: int, skip_own_id: bool, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    result_tables = [_build_results_table(*np.zeros((3, 0), np.int64))]
    if len(queries) and len(vectors):
        tables = (queries, vectors.sort_by("id"))
        n_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
        )
        query_matrix, vector_matrix = (_to_matrix(table, n_dims) for table in tables)
        query_ids, vector_ids = (table["id"].to_numpy() for table in tables)
        for query_rows, vector_rows in product(
            _split_by_magnitude(query_matrix), _split_by_magnitude(vector_matrix)
        ):
            query_subset = query_matrix[query_rows]
            vector_subset = vector_matrix[vector_rows]
            # Fetch one extra result when self-matches will be filtered out.
            results, _ = search_block(
                query_subset, vector_subset, min(k + skip_own_id, len(vector_subset))
            )
            query_subset = query_subset.astype(
                object
                if _select_exact_dtype(query_subset, vector_subset) is object
                else int
            )
            for rows in vector_rows[results.T]:
                scores = (query_subset * vector_matrix[rows]).sum(axis=1)
                result_tables.append(
                    _build_results_table(
                        query_ids[query_rows], vector_ids[rows], scores
                    )
                )
    results = pa.concat_tables(result_tables)
    return (
        results.filter(pc.not_equal(*results.columns[:2])) if skip_own_id else results
    )


def _build_results_table(
    query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vector_ids,
            "score": scores.clip(_LONG.min, _LONG.max).astype(np.int64),
            "rough_score": scores.astype(float),
        }
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    flat_values = np.zeros(len(table) * n_dims, np.int64)
    flat_values[expand_ranges(np.arange(len(table)) * n_dims, lengths)] = (
        pc.list_flatten(table["vector"])
    )
    return flat_values.reshape(len(table), n_dims)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int
) -> DataFrame:
    vector = quantize(col(vector_col), scale)
    deduplicated = df.groupBy(col(id_col).cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )
    return settle(deduplicated).dropna()


def _replicate_across_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it for every block of the other side."""
    block_id = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    other_block_ids = sequence(lit(0), lit(n_other_blocks - 1))
    return df.select(
        "*", block_id.alias(block_col), explode(other_block_ids).alias(other_block_col)
    )
