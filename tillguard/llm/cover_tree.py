"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the maximum possible score, so that rounding errors never prune a result.
TOLERANCE = 1e-9

_MAX_CHILDREN = 8
_MAX_DEPTH = 24


@dataclass(frozen=True)
class Node:
    """A tree node whose points, ``rows``, lie within ``radius`` of ``centre`` and have norm at most ``longest``."""

    rows: slice
    centre: np.ndarray
    centre_length: float
    radius: float
    longest: float
    children: list[Node]


class CoverTree:
    """A cover tree built top-down, with each node's points stored contiguously.

    A node's first child shares its centre (nesting). Each subsequent centre is the point farthest from those already
    selected (separation), until all points lie within half the radius of a centre (covering). In high dimensions
    this would select nearly every point, so each level shrinks the radius only as far as eight centres allow.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.order = np.arange(len(points))
        self._leaf_size = leaf_size
        self.root = self._node(
            points, 0, points[0], l2_norms(points - points[0]), depth=0
        )
        self.ids, self.points = ids[self.order], points[self.order]

    def _node(
        self,
        points: np.ndarray,
        start: int,
        centre: np.ndarray,
        distances: np.ndarray,
        depth: int,
    ) -> Node:
        rows = slice(start, start + len(distances))
        node_points = points[self.order[rows]]
        radius = distances.max()
        children = []
        if len(node_points) > self._leaf_size:
            if radius and depth < _MAX_DEPTH:
                centres, assignments, distances = _select_centres(
                    node_points, centre, distances
                )
            else:
                # Duplicates, or points still unseparated at the maximum depth, are split into leaves by position.
                assignments = np.arange(len(node_points)) // self._leaf_size
                centres = [centre] * (assignments[-1] + 1)
            self.order[rows] = self.order[rows][np.argsort(assignments, kind="stable")]
            for index, child_centre in enumerate(centres):
                children.append(
                    self._node(
                        points,
                        start,
                        child_centre,
                        distances[assignments == index],
                        depth + 1,
                    )
                )
                start = children[-1].rows.stop
        return Node(
            rows,
            centre,
            float(l2_norms(centre)),
            float(radius),
            float(l2_norms(node_points).max()),
            children,
        )


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _select_centres(
    points: np.ndarray, centre: np.ndarray, distances: np.ndarray
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return centres chosen by farthest-first traversal, with each point's nearest centre index and distance."""
    centres = [centre]
    assignments = np.zeros(len(points), int)
    target_radius = distances.max() / 2
    while distances.max() > target_radius and len(centres) < _MAX_CHILDREN:
        centres.append(points[distances.argmax()].copy())
        new_distances = l2_norms(points - centres[-1])
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments, distances


def score_upper_bound(queries: Node, data: Node) -> float:
    """Return an upper bound on the inner product of any point in ``queries`` with any point in ``data``."""
    slack = (
        queries.radius * data.centre_length
        + data.radius * queries.centre_length
        + queries.radius * data.radius
    )
    norm_bound = queries.longest * data.longest
    return (
        min(queries.centre @ data.centre + slack, norm_bound) + TOLERANCE * norm_bound
    )


class DualTreeSearch:
    """Find each query's top ``k`` scores at or above its floor, excluding self-matches. Ties go to the lower id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, floors: np.ndarray):
        self._queries = queries
        self._data = data
        self._k = k
        self._needed = floors[queries.order]
        self._scores = np.full((len(floors), k), -np.inf)
        self._ids = np.zeros((len(floors), k), np.int64)
        self.scored_pairs = 0
        self._visit(queries.root, data.root)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of query ids, neighbour ids and scores."""
        rows, ranks = np.nonzero(self._scores > -np.inf)
        return (
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        )

    def _visit(self, queries: Node, data: Node) -> None:
        if score_upper_bound(queries, data) < self._needed[queries.rows].min():
            return
        if data.children and (data.radius >= queries.radius or not queries.children):
            for child in sorted(
                data.children, key=lambda child: -(queries.centre @ child.centre)
            ):
                self._visit(queries, child)
        elif queries.children:
            for child in queries.children:
                self._visit(child, data)
        else:
            self._score_leaves(queries.rows, data.rows)

    def _score_leaves(self, query_rows: slice, data_rows: slice) -> None:
        scores = self._queries.points[query_rows] @ self._data.points[data_rows].T
        ids = self._data.ids[data_rows]
        self.scored_pairs += scores.size
        is_candidate = (scores >= self._needed[query_rows, None]) & (
            self._queries.ids[query_rows, None] != ids
        )
        rows, columns = np.nonzero(is_candidate)
        if not len(rows):
            return
        updated_rows = query_rows.start + np.flatnonzero(is_candidate.any(axis=1))
        query_indices = np.concatenate(
            [np.repeat(updated_rows, self._k), query_rows.start + rows]
        )
        scores = np.concatenate(
            [self._scores[updated_rows].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self._ids[updated_rows].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]
        self._needed[updated_rows] = np.maximum(
            self._needed[updated_rows], self._scores[updated_rows, -1]
        )
