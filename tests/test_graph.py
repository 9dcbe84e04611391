"""Test connected components and shortest distances against a reference breadth-first search."""

import random

import pytest

from tests.support import create_df, list_scratch_folders, collect_sorted_tuples
from tillguard.operators import distances
from tillguard.operators.distances import nearest_sources
from tillguard.operators.graph import connected_components
from tillguard.operators.links import shared_identifier_groups


@pytest.fixture(scope="module")
def groups():
    """Return node groups forming a long chain, a star, a random subgraph and isolated pairs."""
    rng = random.Random(5)
    chain = [f"link{i}" for i in rng.sample(range(120), 120)]
    return [
        *([src, dst] for src, dst in zip(chain, chain[1:])),
        *(["hub", f"spoke{i}"] for i in range(60)),
        *(
            [f"knot{i}" for i in rng.sample(range(90), rng.randint(2, 4))]
            for _ in range(60)
        ),
        *([f"é{i}", f"😀{i}"] for i in range(5)),
        ["spoke1", chain[0]],
    ]


def search(groups, sources):
    visited = {source: (0, source) for source in sources}
    for hops in range(1, sum(map(len, groups))):
        reached_groups = [group for group in groups if visited.keys() & group]
        candidates = [
            (min(visited[node] for node in group if node in visited), group)
            for group in reached_groups
        ]
        for (_, source), group in sorted(candidates):
            for node in group:
                visited.setdefault(node, (hops, source))
    return visited


def create_groups_df(spark, groups):
    return create_df(
        spark, {"members": "array<string>"}, [(group,) for group in groups]
    )


@pytest.mark.parametrize("task_links", [3, 100_000])
def test_connected_components(spark, groups, task_links):
    nodes_by_label = {}
    for node, label in collect_sorted_tuples(
        connected_components(create_groups_df(spark, groups), task_links)
    ):
        nodes_by_label.setdefault(label, []).append(node)
    assert sorted(
        node for nodes in nodes_by_label.values() for node in nodes
    ) == sorted(set().union(*groups))
    for nodes in nodes_by_label.values():
        assert set(nodes) == search(groups, nodes[:1]).keys()


@pytest.mark.parametrize("task_links", [0, 25, 150, 100_000])
def test_nearest_sources(spark, groups, task_links):
    sources = [
        "spoke7",
        "spoke12",
        "knot3",
        "knot40",
        "knot41",
        groups[84][0],
        "😀1",
        "alone",
    ]
    result_df = nearest_sources(
        create_groups_df(spark, groups),
        create_df(spark, {"node": "string"}, zip(sources)),
        task_links,
    )
    expected = sorted(
        (node, hops, source) for node, (hops, source) in search(groups, sources).items()
    )
    assert collect_sorted_tuples(result_df, "node", "hops", "source") == expected


def test_long_chain_converges_quickly_and_cleans_up_scratch_folders(spark, monkeypatch):
    chain_df = spark.range(9_999).selectExpr(
        "array(string(id), string(id + 1)) AS members"
    )
    iterations = []
    original_removable = distances._removable
    scratch_before = list_scratch_folders(spark)
    monkeypatch.setattr(
        distances,
        "_removable",
        lambda edges, seed: iterations.append(seed) or original_removable(edges, seed),
    )
    result_df = nearest_sources(
        chain_df, create_df(spark, {"node": "string"}, [("0",)]), task_links=0
    )
    assert collect_sorted_tuples(result_df, "hops", "node", "source") == [
        (hops, str(hops), "0") for hops in range(10_000)
    ]
    assert len(iterations) < 30
    assert len(list_scratch_folders(spark) - scratch_before) <= 3


def test_search_terminates_when_large_component_has_no_source(spark, groups):
    result_df = nearest_sources(
        create_groups_df(spark, groups),
        create_df(spark, {"node": "string"}, [("é1",)]),
        task_links=150,
    )
    assert collect_sorted_tuples(result_df, "node", "hops", "source") == [
        ("é1", 0, "é1"),
        ("😀1", 1, "é1"),
    ]


def test_identifiers_shared_by_over_fifty_customers_are_ignored(spark):
    rows = [(f"c{i}", "fifty", None) for i in range(50)] * 2
    rows += [(f"c{i}", "fifty-one", "") for i in range(51)]
    rows += [
        ("by device", "same text", None),
        ("by address", None, "same text"),
        (None, "fifty", None),
    ]
    payments_df = create_df(
        spark, dict.fromkeys(("customer_id", "device_id", "ip_address"), "string"), rows
    )
    assert collect_sorted_tuples(shared_identifier_groups(payments_df)) == [
        (sorted(f"c{i}" for i in range(50)),)
    ]
