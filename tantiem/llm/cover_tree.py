"""Cover tree for exact inner product search within a score range over one shard's integer vectors.

Each vector is augmented with one component so that all have the maximum norm (Bachrach et al.,
2014). Queries are padded with 0, so their inner products are unchanged and depend only on angles.
The tree (Beygelzimer, Kakade and Langford, 2006) is built on this angular distance. A node's
children form an epsilon-net of its points: their centres are separated by more than the level's
radius, and every point is within that radius of a centre. The angle to a node's centre, plus or
minus its radius, therefore bounds the inner products of all points in its subtree.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tantiem.llm.arrays import lengths_to_offsets, change_mask, concat_ranges

# Factor by which the covering radius shrinks from one level to the next.
LEVEL_RATIO = 1.3
# Children up to this size are not worth a bound check, so their points become leaves of the parent.
MAX_LEAF_POINTS = 48
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Upper bound on the rounding error of an angle, in radians. Also the minimum radius of a level.
_TOLERANCE = 1e-5
_NET_BLOCK, _CELLS = 256, 2**20

# Maps query indices and a slice of the tree's points to a mask of eligible (query, point) pairs.
CandidateFilter = Callable[[np.ndarray, slice], np.ndarray]


@dataclass(frozen=True)
class CoverTree:
    """Cover tree stored breadth-first in flat arrays. Every point is a leaf of exactly one node.

    Attributes:
        points: the vectors, grouped by node.
        centres: index of each node's centre point.
        radii: maximum angle from each node's centre to any point in its subtree.
        child_bounds: offsets of each node's children in the node arrays.
        leaf_bounds: offsets of each node's leaves in ``points``.
    """

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray
    leaf_bounds: np.ndarray

    def search(
        self,
        queries: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        top_k: TopK,
        candidate_filter: CandidateFilter,
    ) -> int:
        """Update ``top_k`` with each query's highest scores between ``lows`` and ``highs``.

        Each query runs a best-first search, ordered by the upper bound on a node's scores. The
        number of nodes it expands doubles on every pass, and queries at the same node are batched.
        Returns the total number of leaves scored across all queries.
        """
        norm_products = _l2_norms(queries) * self._longest
        float_queries = queries.astype(np.float64)
        # Floating-point sums of integers are exact, and much faster, as long as they stay small.
        exact_queries = (
            float_queries if norm_products.max(initial=0) < 2**52 else queries
        )
        query_idx = np.flatnonzero(lows <= highs)
        node_idx = np.zeros(len(query_idx), np.int64)
        upper_bounds = np.full(len(query_idx), np.inf)
        nodes_per_pass, num_scored = 1, 0
        while len(query_idx):
            order = np.lexsort((-upper_bounds, query_idx))
            is_selected = _rank_within_groups(query_idx[order]) < nodes_per_pass
            selected = order[is_selected]
            deferred = order[~is_selected]
            selected = selected[np.argsort(node_idx[selected], kind="stable")]
            frontier = [
                (query_idx[deferred], node_idx[deferred], upper_bounds[deferred])
            ]
            for group in np.split(
                selected, np.flatnonzero(change_mask(node_idx[selected]))[1:]
            ):
                node, batch = node_idx[group[0]], query_idx[group]
                for leaves in self._leaves(node, max(_CELLS // len(batch), 1)):
                    scores = exact_queries[batch] @ self.points[leaves].T.astype(
                        exact_queries.dtype
                    )
                    scores = scores.astype(np.int64)
                    thresholds = top_k.floors(batch, lows)
                    in_range = (scores >= thresholds[:, None]) & (
                        scores <= highs[batch, None]
                    )
                    top_k.offer(
                        batch,
                        leaves,
                        scores,
                        in_range & candidate_filter(batch, leaves),
                    )
                    num_scored += scores.size
                children = np.arange(
                    self.child_bounds[node], self.child_bounds[node + 1]
                )
                lower, upper = self._score_bounds(
                    float_queries[batch], norm_products[batch, None], children
                )
                row, child = np.nonzero(
                    (lower <= highs[batch, None]) & (upper >= lows[batch, None])
                )
                frontier.append((batch[row], children[child], upper[row, child]))
            query_idx, node_idx, upper_bounds = map(np.concatenate, zip(*frontier))
            viable = upper_bounds >= top_k.floors(query_idx, lows)
            query_idx = query_idx[viable]
            node_idx = node_idx[viable]
            upper_bounds = upper_bounds[viable]
            nodes_per_pass = min(2 * nodes_per_pass, len(self.centres))
        return num_scored

    @cached_property
    def _longest(self) -> float:
        return _l2_norms(self.points).max()

    def _leaves(self, node: int, chunk_size: int) -> list[slice]:
        start, end = self.leaf_bounds[node : node + 2]
        return [
            slice(offset, min(offset + chunk_size, end))
            for offset in range(start, end, chunk_size)
        ]

    def _score_bounds(
        self, queries: np.ndarray, norm_products: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's scores in each node's subtree."""
        angles = _cosines_to_angles(
            queries @ self.points[self.centres[nodes]].T / np.maximum(norm_products, 1)
        )
        padded_radii = self.radii[nodes] + _TOLERANCE
        rounding_margin = norm_products * 1e-12
        lower = (
            norm_products * np.cos(np.minimum(angles + padded_radii, np.pi))
            - rounding_margin
        )
        return (
            lower,
            norm_products * np.cos(np.maximum(angles - padded_radii, 0))
            + rounding_margin,
        )


class TopK:
    """Running top ``k`` ``scores`` and their ``ids`` per query. Ties go to the smaller id."""

    def __init__(self, num_queries: int, k: int, point_ids: np.ndarray) -> None:
        self.scores = np.full((num_queries, k), LOWEST)
        self.ids = np.zeros((num_queries, k), np.int64)
        self._point_ids, self._k = point_ids, k

    def floors(self, query_idx: np.ndarray, lows: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter the top k of each given query."""
        return np.maximum(lows[query_idx], self.scores[query_idx, -1])

    def offer(
        self, query_idx: np.ndarray, points: slice, scores: np.ndarray, mask: np.ndarray
    ) -> None:
        """Merge the ``scores`` selected by ``mask`` into the top k of the given queries."""
        counts = mask.sum(axis=1)
        if (exceeds_k := counts > self._k).any():
            masked_scores = np.where(mask[exceeds_k], scores[exceeds_k], LOWEST)
            mask[exceeds_k] = (
                masked_scores
                >= np.partition(masked_scores, -self._k)[:, -self._k, None]
            )
        rows = np.flatnonzero(counts)
        row_idx, point_idx = np.nonzero(mask[rows])
        updated = query_idx[rows]
        group_ids = np.concatenate([row_idx, np.repeat(np.arange(len(rows)), self._k)])
        merged_scores = np.concatenate(
            [scores[rows[row_idx], point_idx], self.scores[updated].ravel()]
        )
        merged_ids = np.concatenate(
            [self._point_ids[points][point_idx], self.ids[updated].ravel()]
        )
        order = np.lexsort((merged_ids, ~merged_scores, group_ids))
        top_idx = order[_rank_within_groups(group_ids[order]) < self._k].reshape(
            -1, self._k
        )
        self.scores[updated], self.ids[updated] = (
            merged_scores[top_idx],
            merged_ids[top_idx],
        )


def build_tree(
    vectors: np.ndarray, leaf_points: int = MAX_LEAF_POINTS
) -> tuple[CoverTree, np.ndarray]:
    """Build a tree from one or more vectors and return it with each point's index in the input."""
    unit_vectors = project_to_unit_sphere(vectors)
    queue = deque([(0, np.arange(len(vectors)))])
    centres = []
    radii = []
    child_counts = []
    leaves = []
    while queue:
        centre, members = queue.popleft()
        radius, children = _cosines_to_angles(
            (unit_vectors[members] @ unit_vectors[centre]).min()
        ), np.zeros(0, int)
        if len(members) > leaf_points and radius > _TOLERANCE:
            child_centres, nearest = _select_child_centres(
                unit_vectors[members], np.searchsorted(members, centre), radius
            )
            sizes = np.bincount(nearest, minlength=len(child_centres))
            children = np.flatnonzero((sizes > leaf_points) & (sizes < len(members)))
            queue.extend(
                (members[child_centres[child]], members[nearest == child])
                for child in children
            )
            members = members[~np.isin(nearest, children)]
        centres.append(centre)
        radii.append(radius)
        child_counts.append(len(children))
        leaves.append(members)
    order = np.concatenate(leaves)
    offsets = lengths_to_offsets(child_counts) + 1, lengths_to_offsets(
        [len(node_leaves) for node_leaves in leaves]
    )
    return (
        CoverTree(
            vectors[order], np.argsort(order)[centres], np.array(radii), *offsets
        ),
        order,
    )


def project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a component that equalises the vectors' norms, then scale them to unit length."""
    norms = _l2_norms(vectors)
    max_norm = max(norms.max(), 1)
    extra_component = np.sqrt((max_norm - norms) * (max_norm + norms))
    return np.column_stack([vectors, extra_component]) / max_norm


def level_radius(radius: float) -> float:
    """Return the largest level covering radius that is strictly smaller than ``radius``."""
    return np.pi / LEVEL_RATIO ** (
        np.floor(np.log(np.pi / radius) / np.log(LEVEL_RATIO)) + 1
    )


def _select_child_centres(
    points: np.ndarray, parent_centre: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next level's centres, starting with the parent's, and each point's nearest one."""
    min_cosine = np.cos(level_radius(radius))
    centres = [parent_centre]
    nearest = np.zeros(len(points), int)
    cosines = points @ points[parent_centre]
    while len(candidates := np.flatnonzero(cosines < min_cosine)[:_NET_BLOCK]):
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for i in np.flatnonzero(covers.any(axis=1)):
            if is_centre[i]:
                is_centre &= ~covers[i]
        new_centres, chunk_size = (
            points[candidates[is_centre]].T,
            _CELLS // is_centre.sum(),
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(points), chunk_size)
        ):
            products = points[chunk] @ new_centres
            closest = products.argmax(axis=1)
            max_cosines = products[np.arange(len(closest)), closest]
            nearest[chunk] = np.where(
                max_cosines > cosines[chunk], closest + len(centres), nearest[chunk]
            )
            cosines[chunk] = np.maximum(max_cosines, cosines[chunk])
        centres.extend(candidates[is_centre])
    return np.array(centres), nearest


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64))


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(change_mask(sorted_keys)), append=len(sorted_keys))
    )
