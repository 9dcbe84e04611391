"""Exact top-k maximum inner product search, using cover trees distributed across Spark tasks.

The top level of the data tree is a bounded set of *cells*, each a centre with a covering radius. Every query
first searches its home cell, whose centre scores highest. The kth score found there is a lower bound (``floor``)
used to prune the other cells by their radius. Within a cell, a task takes one block of queries and one
of data, indexes both, and runs a dual-tree search. Skewed cells are split into more blocks.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillguard.functions.expressions import typed_literal, aliased_columns
from tillguard.llm.arrays import from_list_array, offsets_to_row_indices, rebatch_by_key
from tillguard.llm.cover_tree import TOLERANCE, CoverTree, DualTreeSearch, l2_norms
from tillguard.llm.rows import bounded_sample
from tillguard.llm.workers import Batches, map_batches
from tillguard.sources.scratch import stage

# The centres are broadcast, so cap both their number and their total element count.
_MAX_CELLS = 4096
_MAX_CENTRE_ELEMENTS = 2**22

_QUERY_LEAF, _DATA_LEAF = 128, 512
_BATCH_SIZE = 512


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_numbers: int = 2**20
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``. A candidate with the query's own id is excluded, and ties
    go to the lower id. Scores are doubles, so integer vectors give exact scores up to 2^53. A block holds
    about ``block_numbers`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Short vectors are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the
    maximum vector. A query with fewer than ``k`` candidates returns them all, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates = _filter_valid_vectors(candidates)
    num_candidates, dim = valid_candidates.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    block_rows = max(block_numbers // dim, 1)
    num_cells = min(
        math.ceil(num_candidates / block_rows), _MAX_CELLS, _MAX_CENTRE_ELEMENTS // dim
    )
    sample = _to_matrix(
        bounded_sample(valid_candidates, num_cells).toArrow()["vector"], dim
    )
    centres = valid_candidates.sparkSession.sparkContext.broadcast(
        sample if len(sample) else np.zeros((1, dim))
    )

    assignments = stage(
        _place(valid_candidates, centres).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    cell_sizes = np.zeros(len(centres.value), int)
    radii = np.full(len(centres.value), np.nan)
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        cell_sizes[cell], radii[cell] = count, radius

    unique_queries = stage(
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(*aliased_columns(vector="max(vector)", floor="double('-inf')"))
    )
    home_results = stage(
        _select_top_k(
            _search_cells(
                _route_queries_to_cells(unique_queries, centres, radii, at_home=True),
                assignments,
                cell_sizes,
                block_rows,
                k,
            ),
            k,
        )
    )
    lower_bounds = home_results.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score"
    )
    bounded_queries = unique_queries.join(lower_bounds, "id", "left").selectExpr(
        "id", "vector", "coalesce(score, floor) AS floor"
    )
    other_results = _search_cells(
        _route_queries_to_cells(bounded_queries, centres, radii, at_home=False),
        assignments,
        cell_sizes,
        block_rows,
        k,
    )
    return _select_top_k(home_results.drop("rank").unionByName(other_results), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    return typed.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim``.

    Truncation is safe because query components beyond the longest candidate would only be multiplied by zero.
    """
    offsets, values = from_list_array(vectors)
    if np.all(np.diff(offsets) == dim):
        return values.reshape(-1, dim)
    rows = offsets_to_row_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BATCH_SIZE)
    )


def _place(candidates: DataFrame, centres: Broadcast) -> DataFrame:
    """Add each vector's nearest ``cell`` and its ``distance`` from the centre."""

    def assign_nearest_cells(batches: Batches) -> Batches:
        half_squared_norms = l2_norms(centres.value) ** 2 / 2
        for batch in _split_batches(batches):
            vectors = _to_matrix(batch["vector"], centres.value.shape[1])
            cells = (
                (vectors @ centres.value.T - half_squared_norms)
                .argmax(axis=1)
                .astype(np.int32)
            )
            distances = l2_norms(vectors - centres.value[cells])
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    return map_batches(
        candidates,
        assign_nearest_cells,
        "id long, vector array<double>, cell int, distance double",
    )


def _route_queries_to_cells(
    queries: DataFrame, centres: Broadcast, radii: np.ndarray, at_home: bool
) -> DataFrame:
    """Pair each query with its home ``cell`` if ``at_home``, else with every other cell that could score at least ``floor``."""

    def select_cells(batches: Batches) -> Batches:
        nonempty_cells = np.flatnonzero(~np.isnan(radii))
        cell_centres = centres.value[nonempty_cells]
        padded_radii = radii[nonempty_cells] + TOLERANCE * (
            radii[nonempty_cells] + l2_norms(cell_centres)
        )
        for batch in _split_batches(batches) if len(nonempty_cells) else ():
            vectors = _to_matrix(batch["vector"], cell_centres.shape[1])
            # Unlike matmul, einsum rounds a row the same way in any batch, so both passes pick the same home cell.
            centre_scores = np.einsum("qi,ci->qc", vectors, cell_centres)
            is_home = centre_scores.argmax(axis=1)[:, None] == np.arange(
                len(nonempty_cells)
            )
            is_pruned = (
                centre_scores + np.outer(l2_norms(vectors), padded_radii)
                < batch["floor"].to_numpy()[:, None]
            )
            rows, cells = np.nonzero(is_home if at_home else ~is_home & ~is_pruned)
            for start in range(0, len(rows), _BATCH_SIZE):
                chunk = slice(start, start + _BATCH_SIZE)
                yield batch.take(rows[chunk]).append_column(
                    "cell", pa.array(nonempty_cells[cells[chunk]], pa.int32())
                )

    return map_batches(
        queries, select_cells, "id long, vector array<double>, floor double, cell int"
    )


def _search_cells(
    routed_queries: DataFrame,
    assignments: DataFrame,
    cell_sizes: np.ndarray,
    block_rows: int,
    k: int,
) -> DataFrame:
    """Search every tile, which is a pair of a query block and a data block from the same cell."""
    query_counts = np.zeros_like(cell_sizes)
    for cell, count in routed_queries.groupBy("cell").count().collect():
        query_counts[cell] = count
    num_data_blocks, num_query_blocks = (
        get(
            typed_literal((-(-row_counts // block_rows)).tolist(), "array<long>"),
            col("cell"),
        )
        for row_counts in (cell_sizes, query_counts)
    )

    def hash_to_block(num_blocks: Column, key_col: str) -> Column:
        return pmod(xxhash64(key_col), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(when(num_blocks > 0, sequence(lit(0), num_blocks - 1)))

    query_blocks = routed_queries.withColumns(
        {
            "query_block": hash_to_block(num_query_blocks, "id"),
            "data_block": explode_blocks(num_data_blocks),
        }
    )
    data_blocks = assignments.withColumns(
        {
            "query_block": explode_blocks(num_query_blocks),
            "data_block": hash_to_block(num_data_blocks, "serial"),
        }
    )
    tile_key = xxhash64("cell", "query_block", "data_block").alias("tile")
    tiles = query_blocks.unionByName(data_blocks, allowMissingColumns=True).select(
        tile_key, "id", "vector", "floor"
    )

    def search_partition(batches: Batches) -> Batches:
        for rows, bounds in rebatch_by_key(batches, "tile"):
            for start, end in pairwise(bounds):
                yield _search_tile(rows.slice(start, end - start), k)

    partitioned_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned_tiles, search_partition, "query_id long, vec_id long, score double"
    )


def _search_tile(rows: pa.Table, k: int) -> pa.RecordBatch:
    """Run a dual-tree search on one tile. Rows with a non-null ``floor`` are queries; the rest are candidates."""
    queries = rows.filter(rows["floor"].is_valid())
    candidates = rows.filter(rows["floor"].is_null())
    dim = max(np.diff(from_list_array(candidates["vector"])[0]).max(), 1)
    query_tree = CoverTree(
        queries["id"].to_numpy(), _to_matrix(queries["vector"], dim), _QUERY_LEAF
    )
    data_tree = CoverTree(
        candidates["id"].to_numpy(), _to_matrix(candidates["vector"], dim), _DATA_LEAF
    )
    results = DualTreeSearch(
        query_tree, data_tree, k, queries["floor"].to_numpy()
    ).results()
    return pa.record_batch(list(results), ["query_id", "vec_id", "score"])


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` results per query. Spark applies this limit within each task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
