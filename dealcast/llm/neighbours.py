"""Nearest neighbours by a block matrix join on vectors quantised to 8 bits.

Queries and candidates are split into blocks of bounded size, and every pair of blocks is compared
in a task. There, products of int8 tiles give approximate distances. By the triangle inequality,
each is off by no more than the sum of the two vectors' quantisation errors. Only the pairs that
these bounds cannot prune are rescored in double precision and pushed onto their query's top-k heap.
Since the bounds always hold, the result equals that of an exact brute-force search.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from dealcast.operators.keyed import top_n_per_group
from dealcast.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Components in a block of vectors: 16,384 vectors of 64 dimensions, or 1,024 of 1,024.
BLOCK_VALUES = 1 << 20

_QUERY_TILE_SIZE = 128
_CANDIDATE_TILE_SIZE = 2048
_MAX_BATCH_VALUES = 1 << 21
_INT8_MAX = 127
# Allowance for floating-point rounding in the approximate distances, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-6

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` nearest candidates of each query.

    Both tables have `vec_id` and `embedding`. `score` is the Euclidean distance, and ties go to
    the smaller id. A query never matches its own id, and only matches vectors of the same
    dimension. A row is ignored if its id is null, or its vector is null, empty or zero or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    sides = [materialize(_filter_valid_vectors(side)) for side in (queries, candidates)]
    block_counts = [
        max(
            math.ceil((side.agg(F.sum("dimensions")).first()[0] or 0) / block_values), 1
        )
        for side in sides
    ]

    def group_by_block_pair(side: int):
        """Hash each vector to a block and replicate it for every block of the other side."""
        own_block = pmod(xxhash64("vec_id"), block_counts[side]).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[1 - side] - 1)))
        replicated = sides[side].withColumn(f"block_{side}", own_block)
        replicated = replicated.withColumn(f"block_{1 - side}", other_blocks)
        return replicated.groupBy("dimensions", "block_0", "block_1")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    schema = "query_id long, vec_id long, score double"
    block_results = (
        group_by_block_pair(0)
        .cogroup(group_by_block_pair(1))
        .applyInArrow(search, schema)
    )
    top_k = top_n_per_group(block_results, ["query_id"], ["score", "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN is greater than infinity in Spark.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return (
        vectors.filter(
            isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


class _QuantizedTile(NamedTuple):
    """Vectors approximated as `scales` times int8 `codes`, with L2 error bounded by `errors`."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    squared_lengths: np.ndarray


def _build_quantized_tiles(block: pa.Table, tile_size: int) -> list[_QuantizedTile]:
    tiles = []
    for batch in block.combine_chunks().to_batches(tile_size):
        exact = (
            batch["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(batch), -1)
        )
        scales = np.abs(exact).max(axis=1) / _INT8_MAX
        codes = np.rint(exact / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        sq_norms = np.square(dequantized).sum(axis=1)
        errors = np.linalg.norm(
            exact - dequantized, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms)
        tiles.append(
            _QuantizedTile(
                batch["vec_id"].to_numpy(), exact, codes, scales, errors, sq_norms
            )
        )
    return tiles


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _RESULT_SCHEMA.empty_table()
    candidate_tiles = _build_quantized_tiles(candidates, _CANDIDATE_TILE_SIZE)
    results = []
    for query_tile in _build_quantized_tiles(queries, _QUERY_TILE_SIZE):
        # Entries are negated to form a max-heap, with the farthest neighbour on top.
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            thresholds = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            rows, columns = _prune_candidate_pairs(
                query_tile, candidate_tile, thresholds, k
            )
            for row, distance, vec_id in _exact_top_k(
                query_tile, candidate_tile, rows, columns, k
            ):
                push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
                push(heaps[row], (-distance, -vec_id))
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            results += [(query_id, -vec_id, -distance) for distance, vec_id in heap]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _prune_candidate_pairs(
    queries: _QuantizedTile, candidates: _QuantizedTile, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that may be within `thresholds` and in a query's top `k` for this tile."""
    # BLAS has no integer matrix multiply, but floats represent these sums of int8 products exactly.
    dtype = np.float32 if queries.codes.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    sq_distances = dot_products * np.outer(-2 * queries.scales, candidates.scales)
    sq_distances += queries.squared_lengths[:, None] + candidates.squared_lengths
    estimates = np.sqrt(np.maximum(sq_distances, 0))
    not_self = queries.ids[:, None] != candidates.ids
    # Until its heap is full, a query's threshold is the k-th smallest upper bound in this tile.
    unfilled = np.isinf(thresholds).nonzero()[0]
    if len(unfilled) and len(candidates.ids) >= k:
        upper_bounds = np.where(
            not_self[unfilled], estimates[unfilled] + candidates.errors, np.inf
        )
        thresholds = thresholds.copy()
        thresholds[unfilled] = (
            np.partition(upper_bounds, k - 1)[:, k - 1] + queries.errors[unfilled]
        )
    return (
        not_self
        & (estimates - candidates.errors <= (thresholds + queries.errors)[:, None])
    ).nonzero()


def _exact_top_k(
    queries: _QuantizedTile,
    candidates: _QuantizedTile,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> list[tuple[int, float, int]]:
    """Rescore the pairs exactly and return (row, distance, id) for each row's `k` nearest."""
    distances = np.empty(len(rows))
    batch_size = max(_MAX_BATCH_VALUES // queries.exact.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        diffs = queries.exact[rows[batch]] - candidates.exact[columns[batch]]
        distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))
    ids = candidates.ids[columns]
    # `rows` is ascending, so each row's pairs occupy the same index range after sorting.
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    nearest = np.lexsort((ids, distances, rows))[ranks < k]
    return list(
        zip(rows[nearest].tolist(), distances[nearest].tolist(), ids[nearest].tolist())
    )
