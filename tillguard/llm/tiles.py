"""Exact neighbour counts for the shingle sets in each cluster, without materialising the edge list.

A *tile* is a unit of work for one task: an entire small cluster, or two size-bounded blocks of a large one. A large
cluster also has a *core*: the shingles found in the majority of a small sample of its members. Jaccard distance is a
metric, so the *inner* sets, which lie within half the maximum distance of the core, form a clique. They are
counted without pairwise comparison, so the cost of a group of close duplicates is linear in its size.

More heavily edited duplicates are too far from any core, so counting their neighbours requires all block pairs.
Clustering them does not: sets already known to be connected need no comparison and can be treated as inner sets.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tillguard.functions.expressions import with_columns, aliased_columns, total
from tillguard.llm.arrays import unpack_binary, label_components, rebatch_by_key
from tillguard.llm.shingles import count_shared_shingles
from tillguard.llm.workers import Batches, map_batches
from tillguard.operators.graph import connected_components
from tillguard.operators.skew import join_staged
from tillguard.sources.scratch import ScratchSpace, broadcast_if_small

# Approximate number of sets sampled to compute a core. A poor core affects performance, not correctness.
_CORE_SAMPLE_SIZE = 32

# A pre-pass over the two adjacent blocks only helps if a set would otherwise be compared with more than two.
_HAS_MANY_OUTER_BLOCKS = "outer_blocks > 2"

_SET_COLUMNS = ("component", "set_id", "copies", "size", "shingles")


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the number of sets and shingles per block."""

    sets: int = 1024
    shingles: int = 500_000

    def blocks_for(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the number of blocks needed by the sets matching ``condition``."""
        blocks_by_shingles = total(f"least(size / {self.shingles}, 1)", where=condition)
        return (
            f"ceil(greatest(count_if({condition}) / {self.sets}, {blocks_by_shingles}))"
        )


def count_neighbours(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block: BlockSize,
    scratch: ScratchSpace,
    classes_only: bool,
) -> DataFrame:
    """Return rows of ``set_id``, a ``root`` set connected to it, and a partial neighbour count, ``partners``.

    Summing a set's ``partners`` gives the number of documents in its neighbouring sets. With ``classes_only``,
    connectivity is identical, but counts may include indirect neighbours. ``members`` has the ``component`` and
    ``size`` of each set, and ``sets`` also has its ``set_id``, ``copies`` and ``shingles``.
    """
    cluster_sizes = members.groupBy("component").agg(
        *aliased_columns(blocks=block.blocks_for(), members="count(*)")
    )
    large_clusters = scratch.stage(cluster_sizes.filter("blocks > 1"))
    single_tile_cols = aliased_columns(
        tile="component",
        side="0",
        set_id="set_id",
        copies="copies",
        shingles="shingles",
    )
    if large_clusters.isEmpty():
        return _compare(sets.select(*single_tile_cols), threshold)

    with_sizes = join_staged(
        scratch.stage(sets), large_clusters, "component", "left", count="members"
    )
    with_layout = _with_block_layout(
        _mark_inner(with_sizes.filter("blocks IS NOT NULL"), threshold, scratch),
        block,
        scratch,
    )
    if classes_only and not with_layout.filter(_HAS_MANY_OUTER_BLOCKS).isEmpty():
        connected = _mark_connected(
            with_layout.filter(_HAS_MANY_OUTER_BLOCKS), threshold, scratch
        )
        with_layout = with_layout.filter(f"NOT {_HAS_MANY_OUTER_BLOCKS}").unionByName(
            _with_block_layout(connected, block, scratch)
        )
    inner_counts = with_layout.filter("is_inner AND inner_copies > copies").selectExpr(
        "set_id", "root", "inner_copies - copies"
    )
    tiles = (
        with_sizes.filter("blocks IS NULL")
        .select(*single_tile_cols)
        .unionByName(_build_block_pairs(with_layout))
    )
    return _compare(tiles, threshold).union(inner_counts)


def assign_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the connected ``component`` of each ``set_id`` that has an edge to another set."""
    return connected_components(
        edges.select(array(src_col, dst_col).alias("members"))
    ).withColumnRenamed("node", "set_id")


def _with_block_layout(
    flagged_sets: DataFrame, block: BlockSize, scratch: ScratchSpace
) -> DataFrame:
    """Join each set with its cluster's block counts and the total copies and ``root`` of the cluster's inner sets."""
    flagged_sets = scratch.stage(flagged_sets)
    layout_aggs = aliased_columns(
        outer_blocks=block.blocks_for("NOT is_inner"),
        inner_blocks=block.blocks_for("is_inner"),
        inner_copies=total("copies", where="is_inner"),
        root="min(if(is_inner, set_id, NULL))",
    )
    return join_staged(
        flagged_sets,
        scratch.stage(flagged_sets.groupBy("component").agg(*layout_aggs)),
        "component",
    )


def _mark_connected(
    sets: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Compare only adjacent blocks, and flag the largest connected component found in each cluster as ``is_inner``."""
    n_blocks = "(outer_blocks + inner_blocks)"
    with_block = with_columns(sets, block=f"pmod(set_id, {n_blocks})")
    adjacent_pairs = with_columns(
        with_block,
        other=f"explode(array(pmod(block - 1, {n_blocks}), pmod(block + 1, {n_blocks})))",
    )
    edges = scratch.stage(_compare(_assign_tiles(adjacent_pairs), threshold))
    classes = assign_components(edges, "root", "set_id").withColumnRenamed(
        "component", "known_class"
    )
    class_members = scratch.stage(
        sets.select("component", "set_id").join(classes, "set_id")
    )
    class_sizes = class_members.groupBy("component", "known_class").count()
    largest_classes = scratch.stage(
        class_sizes.groupBy("component").agg(
            *aliased_columns(known_class="max_by(known_class, count)")
        )
    )
    inner_sets = join_staged(
        class_members.drop("component"), largest_classes, "known_class"
    ).selectExpr("set_id", "true AS is_inner")
    return (
        sets.select(*_SET_COLUMNS)
        .join(broadcast_if_small(scratch.stage(inner_sets)), "set_id", "left")
        .fillna(False)
    )


def _mark_inner(sets: DataFrame, threshold: float, scratch: ScratchSpace) -> DataFrame:
    """Add ``is_inner`` to the sets of large clusters, based on their Jaccard similarity to the cluster's core."""

    def compute_cores(batches: Batches) -> Batches:
        for rows, bounds in rebatch_by_key(batches, "component"):
            for start, end in pairwise(bounds):
                unique_shingles, set_counts = np.unique(
                    unpack_binary(rows["shingles"][start:end], np.uint64)[1],
                    return_counts=True,
                )
                core = unique_shingles[2 * set_counts > end - start].tobytes()
                yield pa.record_batch(
                    {"component": [rows["component"][start].as_py()], "core": [core]}
                )

    def is_near_core(shingles: bytes, core: bytes | None) -> bool:
        set_hashes = np.frombuffer(shingles, np.uint64)
        core_hashes = np.frombuffer(core or b"", np.uint64)
        intersection_size = len(
            np.intersect1d(set_hashes, core_hashes, assume_unique=True)
        )
        return (
            intersection_size / (len(set_hashes) + len(core_hashes) - intersection_size)
            > (1 + threshold) / 2 + 1e-12
        )

    def flag_inner_sets(batches: Batches) -> Batches:
        for batch in batches:
            is_inner = [
                is_near_core(shingles.as_py(), core.as_py())
                for shingles, core in zip(batch["shingles"], batch["core"])
            ]
            yield batch.drop_columns("core").append_column(
                "is_inner", pa.array(is_inner)
            )

    sample = sets.filter(
        f"pmod(set_id, greatest(blocks, members DIV {_CORE_SAMPLE_SIZE})) = 0"
    )
    by_cluster = (
        sample.select("component", "shingles")
        .repartition("component")
        .sortWithinPartitions("component")
    )
    cores = scratch.stage(
        map_batches(by_cluster, compute_cores, "component long, core binary")
    )
    projected = sets.select(*_SET_COLUMNS)
    output_schema = "component long, set_id long, copies long, size long, shingles binary, is_inner boolean"
    return map_batches(
        join_staged(projected, cores, "component", "left"),
        flag_inner_sets,
        output_schema,
    )


def _build_block_pairs(sets: DataFrame) -> DataFrame:
    """Replicate each set per block to compare with. Outer blocks are numbered first, and inner blocks pair only with them."""
    block_pairs = with_columns(
        sets.filter("outer_blocks > 0"),
        block="if(is_inner, outer_blocks + pmod(set_id, inner_blocks), pmod(set_id, outer_blocks))",
        other="explode(sequence(0, outer_blocks + if(is_inner, 0, inner_blocks) - 1))",
    )
    return _assign_tiles(block_pairs)


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    """Assign each row the ``tile`` key of its (``block``, ``other``) pair and its ``side`` within that tile."""
    tile_key = "xxhash64(component, least(block, other), greatest(block, other))"
    return block_pairs.select(
        *aliased_columns(tile=tile_key, side="int(sign(block - other))"),
        "set_id",
        "copies",
        "shingles",
    )


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare the sets within each tile. ``side`` is -1 or 1 for two distinct blocks, and 0 for a block self-join."""

    def compare_sets(batches: Batches) -> Batches:
        for rows, bounds in rebatch_by_key(batches, "tile"):
            ids, copies, sides = (
                rows[name].to_numpy() for name in ("set_id", "copies", "side")
            )
            neighbour_counts = np.zeros(len(ids), np.int64)
            roots = np.zeros(len(ids), np.int64)
            for start, end in pairwise(bounds):
                a, b = _find_similar_pairs(
                    *unpack_binary(rows["shingles"][start:end], np.uint64),
                    sides[start:end],
                    threshold,
                )
                np.add.at(neighbour_counts, start + a, copies[start + b])
                np.add.at(neighbour_counts, start + b, copies[start + a])
                roots[start:end] = ids[start + label_components(end - start, a, b)]
            yield pa.record_batch(
                {"set_id": ids, "root": roots, "partners": neighbour_counts}
            ).filter(neighbour_counts > 0)

    by_tile = tiles.repartition("tile").sortWithinPartitions("tile", "side", "set_id")
    return map_batches(by_tile, compare_sets, "set_id long, root long, partners long")


def _find_similar_pairs(
    offsets: np.ndarray, shingles: np.ndarray, sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the tile-local indices of the pairs whose Jaccard similarity is at least ``threshold``."""
    sizes = np.diff(offsets)
    left = slice(0, np.sum(sides <= 0))
    right = slice(np.sum(sides < 0), len(sides))
    intersection_sizes = count_shared_shingles(offsets, shingles, left, right)
    a, b = np.nonzero(
        intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
        >= threshold
    )
    b = b + right.start
    return a[a < b], b[a < b]
