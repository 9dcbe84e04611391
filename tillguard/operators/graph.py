"""Connected components of a graph represented as small cliques.

``groups`` has one array column, ``members``, of bounded length. All members of a group are adjacent,
but pairwise edges are never materialized. Joins on nodes are salted to spread the edges of
high-degree nodes across tasks.
"""

import pandas as pd
from pyspark.sql import DataFrame

from tillguard.functions.expressions import aliased_columns
from tillguard.operators.skew import join_staged, salted_join
from tillguard.sources.scratch import ScratchSpace, stage

# Maximum number of edges one task processes in memory. Larger graphs use distributed joins.
MAX_EDGES_PER_TASK = 100_000


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and ``leader``, the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    node_aggs = aliased_columns(
        leader=f"min_by(choice, xxhash64(choice, {seed}))", degree="count(*) DIV 2"
    )
    return candidates.groupBy("node").agg(*node_aggs)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = join_staged(
            edges.withColumnRenamed(endpoint, "node"), leaders, "node", count="degree"
        )
        edges = joined.drop("node", "degree").withColumnRenamed(
            "leader", f"leader_{endpoint}"
        )
    cross_edges = edges.where("leader_a != leader_b")
    return cross_edges.select(
        *aliased_columns(
            a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
        )
    ).distinct()


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Label the contracted graph's components with union-find. Expects at most ``MAX_EDGES_PER_TASK`` edges."""

    def label_components(pdf: pd.DataFrame) -> pd.DataFrame:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(pdf["a"], pdf["b"]):
            parent[find_root(a)] = find_root(b)
        return pd.DataFrame(
            [(node, find_root(node)) for node in parent], columns=["node", "component"]
        )

    node_type = dict(edges.dtypes)["a"]
    return edges.groupBy().applyInPandas(
        label_components, f"node {node_type}, component {node_type}"
    )


def connected_components(
    groups: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` with its connected ``component``.

    Each iteration merges nodes into randomly chosen leaders, which roughly halves even a long chain,
    so the number of iterations grows with the logarithm of the graph's size and not with its diameter.
    """
    edges = groups.selectExpr("members[0] AS a", "explode(members) AS b").where(
        "a != b"
    )
    levels, scratch = [], ScratchSpace()
    while not levels or edges.count() > task_links:
        levels.append(stage(_elect_leaders(edges, seed=len(levels))))
        contracted = scratch.stage(_contract_edges(edges, levels[-1]))
        scratch.release(edges)
        edges = contracted
    labels = _union_find_components(edges)
    for leaders in reversed(levels):
        joined = salted_join(
            leaders.drop("degree"),
            labels.withColumnRenamed("node", "leader"),
            "leader",
            "left",
        )
        labels = joined.select(
            "node", *aliased_columns(component="coalesce(component, leader)")
        )
    return labels
