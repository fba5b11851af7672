"""A robust-pruned proximity graph for one shard, with batched construction and search.

The graph follows Subramanya et al., "DiskANN", NeurIPS 2019. Points are inserted in batches that
grow with the graph, as in Manohar et al., "ParlayANN", PPoPP 2024.

Each candidate is packed into one unsigned integer: the bits of its squared distance, its node id,
and a low bit that is set once it has been expanded. Sorting candidates orders them by distance.
"""

import math
from dataclasses import dataclass

import numpy as np

from appvitals.llm.arrays import run_start_mask, concat_ranges

NO_NODE = -1
BATCH_SIZE = 256

_NO_CANDIDATE = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ProximityGraph:
    """Distinct points, their adjacency lists padded with `NO_NODE`, and the search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> "ProximityGraph":
        """Link each point to at most `max_degree` of the nodes expanded by a greedy search for it."""
        n_points = len(points)
        order = np.random.default_rng(0).permutation(n_points)
        # Extra slots hold reverse edges to new points, so few nodes need pruning in each batch.
        edges = np.full((n_points, max_degree + max_degree // 2), NO_NODE)
        n_inserted = 1
        while n_inserted < n_points:
            new_nodes = order[
                n_inserted : n_inserted + min(n_inserted // 8 + 1, BATCH_SIZE)
            ]
            expanded = cls(points, edges, order[: math.isqrt(n_inserted)]).search(
                points[new_nodes], beam_width
            )[1]
            edges[new_nodes, :max_degree] = robust_prune(
                points, new_nodes, expanded, max_degree, alpha
            )
            _add_reverse_edges(points, edges, new_nodes, max_degree, alpha)
            n_inserted += len(new_nodes)
        overfull_nodes = np.flatnonzero(
            edges[:, max_degree:].max(axis=1, initial=NO_NODE) != NO_NODE
        )
        edges[overfull_nodes, :max_degree] = robust_prune(
            points, overfull_nodes, edges[overfull_nodes], max_degree, alpha
        )
        edges = edges[:, :max_degree]
        return cls(
            points, edges, _extend_entry_points(edges, order[: math.isqrt(n_points)])
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, returning each query's top `beam_width` nodes and all expanded nodes."""
        active = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, NO_NODE] = True
        beam = np.full((len(queries), beam_width), _NO_CANDIDATE)
        frontier = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            unseen = np.where(seen[active[:, None], frontier], NO_NODE, frontier)
            seen[active[:, None], frontier] = True
            candidates = _encode_candidates(self.points, queries[active], unseen)
            beam[active] = best = np.sort(np.hstack([beam[active], candidates]))[
                :, :beam_width
            ]
            unexpanded = best & 1 == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = unexpanded[has_unexpanded].argmax(axis=1)
            expanded.append(np.full(len(queries), NO_NODE))
            expanded[-1][active] = _nodes(beam[active, nearest])
            beam[active, nearest] |= 1
            frontier = self.edges[expanded[-1][active]]
        return _nodes(beam), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours from `candidates`, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node. A second pass
    fills the remaining slots, skipping only candidates that are `alpha` times closer to a neighbour.
    """
    result = np.full((len(nodes), max_degree), NO_NODE)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        centres = points[nodes[batch]]
        selected = result[batch]
        ranked = _nodes(np.sort(_encode_candidates(points, centres, candidates[batch])))
        deltas = points[ranked] - centres[:, None]
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        node_dist = np.einsum("bii->bi", dot_products).copy()
        # The squared distance from each candidate to the nearest selected neighbour.
        neighbour_dist = np.where(ranked == NO_NODE, -np.inf, np.inf)
        n_selected = np.zeros(len(ranked), np.int64)
        for factor in (1.0, alpha**2):
            while (
                eligible := (factor * neighbour_dist > node_dist)
                & (n_selected < max_degree)[:, None]
            ).any():
                rows = np.flatnonzero(eligible.any(axis=1))
                nearest = eligible[rows].argmax(axis=1)
                selected[rows, n_selected[rows]] = ranked[rows, nearest]
                n_selected[rows] += 1
                pair_dist = (
                    node_dist[rows]
                    + node_dist[rows, nearest][:, None]
                    - 2 * dot_products[rows, nearest]
                )
                neighbour_dist[rows] = np.minimum(neighbour_dist[rows], pair_dist)
                neighbour_dist[rows, nearest] = -np.inf
    return result


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    max_degree: int,
    alpha: float,
) -> None:
    """Add the reverse of each new edge, pruning nodes whose adjacency lists overflow."""
    row, slot = np.nonzero(edges[new_nodes] != NO_NODE)
    order = np.argsort(edges[new_nodes[row], slot], kind="stable")
    sources = new_nodes[row][order]
    targets = edges[new_nodes[row], slot][order]
    starts = np.flatnonzero(run_start_mask(targets))
    nodes = targets[starts]
    counts = np.diff(starts, append=len(targets))
    degrees = (edges[nodes] != NO_NODE).sum(axis=1)
    capacity = edges.shape[1]
    candidates = np.full((len(nodes), max((degrees + counts).max(), capacity)), NO_NODE)
    candidates[:, :capacity] = edges[nodes]
    candidates[
        np.repeat(np.arange(len(nodes)), counts), concat_ranges(degrees, counts)
    ] = sources
    is_overfull = degrees + counts > capacity
    edges[nodes] = np.where(is_overfull[:, None], NO_NODE, candidates[:, :capacity])
    edges[nodes[is_overfull], :max_degree] = robust_prune(
        points, nodes[is_overfull], candidates[is_overfull], max_degree, alpha
    )


def _extend_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return `entry_points`, extended until every node is reachable."""
    reached = np.zeros(len(edges) + 1, bool)
    reached[NO_NODE] = True
    frontier = entry_points
    while True:
        while len(frontier):
            reached[frontier] = True
            frontier = np.unique(edges[frontier][~reached[edges[frontier]]])
        if reached.all():
            return entry_points
        frontier = np.flatnonzero(~reached)[:1]
        entry_points = np.append(entry_points, frontier)


def _encode_candidates(
    points: np.ndarray, centres: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Pack each node id with its squared distance to that row's centre."""
    is_valid = nodes != NO_NODE
    valid_nodes = nodes[is_valid]
    deltas = points.take(valid_nodes, axis=0)
    deltas -= np.repeat(centres, is_valid.sum(axis=1), axis=0)
    distance_bits = (
        np.einsum("ij,ij->i", deltas, deltas).view(np.uint32).astype(np.uint64)
    )
    candidates = np.full(nodes.shape, _NO_CANDIDATE)
    candidates[is_valid] = distance_bits << 32 | valid_nodes.astype(np.uint64) << 1
    return candidates


def _nodes(candidates: np.ndarray) -> np.ndarray:
    return (candidates.astype(np.int32) >> 1).astype(np.int64)
