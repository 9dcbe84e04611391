"""Multi-source shortest paths, without one iteration per hop.

The graph is an edge table. An edge goes from ``a`` to ``b`` and has a ``length`` in half hops. A row with a null
``b`` is a *tentative distance*: a known path of that length from ``a`` to a ``source``. Members of a group of
three or more are half a hop from a virtual group node, so pairwise edges are never materialized.

Breadth-first search would take one Spark job per edge of the longest chain. Instead, each iteration eliminates
about a third of the low-degree nodes and replaces them with shortcut edges, which shrinks chains and trees
geometrically. The remaining graph is dense, so its paths are short. Nodes are then restored in reverse order.
"""

import heapq
import math
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.operators.graph import MAX_EDGES_PER_TASK, connected_components
from tillguard.sources.scratch import ScratchSpace, stage

# Eliminating a node of at most this degree adds only a few shortcut edges.
_MAX_ELIMINATION_DEGREE = 4

_EDGE_COLUMNS = ("a", "b", "length", "source")


def nearest_sources(
    groups: DataFrame, sources: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` to it for every node that can reach a ``node`` in ``sources``.

    Ties go to the smallest source id. Components with at most ``task_links`` edges are searched in memory, in
    parallel tasks, as is the rest of the graph once contracted to that size. Pass 0 to disable in-memory search.
    """
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    with ScratchSpace() as scratch:
        edges = scratch.stage(_build_edges(groups, sources))
        large_components = scratch.stage(
            edges.groupBy("component").count().where(col("count") > task_links)
        )
        num_tasks = max(parallelism, math.ceil(edges.count() / MAX_EDGES_PER_TASK))
        task_edges = with_columns(
            edges.join(large_components, "component", "left_anti"),
            task=f"pmod(xxhash64(component), {num_tasks})",
        )
        distances = [_dijkstra_per_task(task_edges)]
        if not large_components.isEmpty():
            distances.append(
                _contract_and_search(
                    edges.join(large_components, "component", "left_semi"),
                    task_links,
                    scratch,
                )
            )
        reachable = reduce(DataFrame.unionByName, distances).where(
            "startswith(a, 'n') AND length > 0"
        )
        result = stage(
            reachable.selectExpr(
                "substr(a, 2) AS node", "source", "int(length DIV 2) AS hops"
            )
        )
    return result.unionByName(sources.selectExpr("node", "node AS source", "0 AS hops"))


def _build_edges(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Build bidirectional edges and source distances by ``component``. Ids are prefixed ``n`` (node) or ``g`` (group)."""
    entries = with_columns(groups, node="members[0]").unionByName(
        sources.select("node"), allowMissingColumns=True
    )
    labelled = entries.join(connected_components(groups), "node")
    star_edges = with_columns(
        labelled.where("members IS NOT NULL"),
        centre="if(size(members) = 2, concat('n', members[0]), concat('g', md5(to_json(members))))",
        length="if(size(members) = 2, 2L, 1L)",
        member="explode(transform(members, name -> concat('n', name)))",
    )
    bidirectional_edges = star_edges.where("member != centre").selectExpr(
        "component", "stack(2, member, centre, centre, member) AS (a, b)", "length"
    )
    distance_cols = aliased_columns(a="concat('n', node)", length="0L", source="node")
    source_distances = labelled.where("members IS NULL").select(
        "component", *distance_cols
    )
    return bidirectional_edges.unionByName(
        source_distances, allowMissingColumns=True
    ).distinct()


def _dijkstra_per_task(steps: DataFrame) -> DataFrame:
    """Run Dijkstra's algorithm within each ``task``. A component must not span tasks."""

    def run_dijkstra(pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency = defaultdict(list)
        heap = []
        settled = {}
        for a, b, length, source in zip(
            *(pdf[name] for name in ("a", "b", "length", "source"))
        ):
            if pd.isna(b):
                heapq.heappush(heap, (length, source, a))
            else:
                adjacency[a].append((b, length))
        while heap:
            length, source, node = heapq.heappop(heap)
            if node not in settled:
                settled[node] = (node, length, source)
                for neighbour, weight in adjacency[node]:
                    heapq.heappush(heap, (length + weight, source, neighbour))
        return pd.DataFrame(settled.values(), columns=["a", "length", "source"])

    return (
        steps.select("task", *_EDGE_COLUMNS)
        .groupBy("task")
        .applyInPandas(run_dijkstra, "a string, length long, source string")
    )


def _contract_and_search(
    steps: DataFrame, task_links: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each reachable node's shortest distance by contracting the graph, searching it and restoring nodes."""
    steps = scratch.stage(steps.select(*_EDGE_COLUMNS))
    edge_count, levels = steps.count(), []
    # Each iteration eliminates a fifth or more of the eligible nodes, so this many fully contract a chain.
    for seed in range(4 * edge_count.bit_length()):
        if edge_count <= task_links:
            break
        eliminated = scratch.stage(_removable(steps, seed))
        if eliminated.count() <= _MAX_ELIMINATION_DEGREE:
            break
        levels.append(eliminated)
        contracted = scratch.stage(_eliminate_nodes(steps, eliminated))
        scratch.release(steps)
        steps, edge_count = contracted, contracted.count()

    distances = (
        scratch.stage(_dijkstra_per_task(with_columns(steps, task="0")))
        if edge_count <= task_links
        else _relax_edges(steps, scratch)
    )
    for eliminated in reversed(levels):
        restored = scratch.stage(
            distances.unionByName(
                _best_distances(eliminated.selectExpr("a", "inline(steps)"), distances)
            )
        )
        scratch.release(distances, eliminated)
        distances = restored
    return distances


def _removable(steps: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes: those with a lower seeded hash than all their neighbours."""
    # Spark pushes the row number limit below the shuffle, so a high-degree node's edges are never all collected.
    row_number = F.row_number().over(Window.partitionBy("a").orderBy("b"))
    capped_edges = steps.withColumn("place", row_number).where(
        col("place") <= _MAX_ELIMINATION_DEGREE + 1
    )
    nodes = capped_edges.groupBy("a").agg(
        *aliased_columns(steps="collect_list(struct(b, length, source))")
    )
    has_lowest_hash = f"forall(steps, step -> step.b IS NULL OR xxhash64(a, {seed}) < xxhash64(step.b, {seed}))"
    return nodes.where(
        f"size(steps) <= {_MAX_ELIMINATION_DEGREE} AND {has_lowest_hash}"
    )


def _eliminate_nodes(steps: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Remove the ``eliminated`` nodes, replacing each path through one with a shortcut edge."""
    remaining = steps.join(eliminated, "a", "left_anti")
    remaining = remaining.join(
        eliminated.selectExpr("a AS gone"), expr("coalesce(b, a) = gone"), "left_anti"
    )
    edge_pairs = eliminated.selectExpr("steps", "explode(steps) AS back").selectExpr(
        "back", "explode(steps) AS onward"
    )
    shortcuts = edge_pairs.where(
        "back.b IS NOT NULL AND NOT back.b <=> onward.b"
    ).select(
        *aliased_columns(
            a="back.b",
            b="onward.b",
            length="back.length + onward.length",
            source="onward.source",
        )
    )
    return _shortest_per_key(remaining.unionByName(shortcuts), "a", "b")


def _best_distances(steps: DataFrame, distances: DataFrame) -> DataFrame:
    """Return each node's shortest distance: its own tentative one, or one via a neighbour in ``distances``."""
    neighbour_distances = distances.selectExpr("a AS b", "length AS rest", "source")
    candidates = (
        steps.drop("source")
        .join(neighbour_distances, "b")
        .selectExpr("a", "length + rest AS length", "source")
    )
    return _shortest_per_key(
        steps.where("b IS NULL").drop("b").unionByName(candidates), "a"
    )


def _relax_edges(steps: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Relax edges until no distance improves (Bellman-Ford)."""
    edges = steps.where("b IS NOT NULL")
    distances = scratch.stage(
        with_columns(steps.where("b IS NULL").drop("b"), is_new="true")
    )
    while not (frontier := distances.where("is_new")).isEmpty():
        candidates = distances.selectExpr(
            "a", "length", "source", "false AS is_new"
        ).unionByName(with_columns(_best_distances(edges, frontier), is_new="true"))
        merged = (
            candidates.groupBy("a")
            .agg(*aliased_columns(best="min(struct(length, source, is_new))"))
            .select("a", "best.*")
        )
        distances, previous = scratch.stage(merged), distances
        scratch.release(previous)
    return distances.drop("is_new")


def _shortest_per_key(steps: DataFrame, *keys: str) -> DataFrame:
    return (
        steps.groupBy(*keys)
        .agg(*aliased_columns(best="min(struct(length, source))"))
        .select(*keys, "best.*")
    )
