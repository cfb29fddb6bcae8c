"""In-memory similarity join for a single task, using Jaccard distance as a metric."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from viewlake.llm.arrays import lengths_to_offsets, concat_ranges, row_counts
from viewlake.llm.shingles import Similarity

PIVOTS = 16
# Split a region only if that reduces the candidate pairs to below this fraction.
MAX_SPLIT_PAIR_RATIO = 0.7

_EPSILON = 1e-9


def voronoi_windows(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a region membership mask for a pivot-by-point distance matrix.

    Each point belongs to the Voronoi region of its nearest pivot. If a neighbour within `radius`
    belongs to another region, the triangle inequality puts that region's pivot at most
    `2 * radius` further away than the nearest one. The point is replicated to every such region
    with a lower index, so each pair within `radius` shares at least one region.

    Distances are clipped, which preserves the metric. Points far from all pivots then tie, so they
    are assigned to the first region and are not replicated.
    """
    distances = np.minimum(distances, max(0.5, 4 * radius))
    in_window = distances <= distances.min(axis=0) + 2 * radius + _EPSILON
    return in_window & (np.arange(len(distances))[:, None] <= distances.argmin(axis=0))


class SetSpace:
    """A collection of non-empty shingle sets, indexed from 0."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
    ) -> None:
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        # A shingle that occurs in only one set cannot contribute to an intersection.
        is_shared = counts[codes] > 1
        self._codes = codes[is_shared]
        self._shared = row_counts(is_shared, offsets)
        self._bounds = lengths_to_offsets(self._shared)
        self._sizes = np.diff(offsets)
        self._marks = np.zeros(len(counts), np.uint16)
        self._similarity = similarity

    def compare(
        self, pivots: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pivot-by-point Jaccard distances and a match mask, for up to `PIVOTS` pivots."""
        for bit, pivot in enumerate(pivots):
            self._marks[self._codes[self._bounds[pivot] : self._bounds[pivot + 1]]] |= (
                1 << bit
            )
        bitmasks = self._marks[self._codes_of(points)]
        self._marks[self._codes_of(pivots)] = 0

        nonempty = np.flatnonzero(self._shared[points])
        starts = lengths_to_offsets(self._shared[points])[nonempty]
        overlap = np.zeros((len(pivots), len(points)), np.int64)
        for bit in range(len(pivots)):
            overlap[bit, nonempty] = np.add.reduceat(
                bitmasks >> bit & 1, starts, dtype=np.int32
            )
        union = self._sizes[pivots, None] + self._sizes[points] - overlap
        return 1 - overlap / union, self._similarity.links(overlap, union)

    def join(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the similarity graph and each set's component label.

        Pivots are compared with every set in their region and then removed. The remaining sets
        are partitioned by pivot, and each subregion is processed the same way, stopping early
        once all its sets are in one component.
        """
        component = np.arange(len(self._sizes))
        rng = np.random.default_rng(0)
        edges = [np.zeros((0, 2), np.int64)]
        regions = [self._linkable()]
        while regions:
            points = regions.pop()
            labels, counts = np.unique(component[points], return_counts=True)
            if len(labels) < 2:
                continue
            pivot_candidates = points[component[points] != labels[counts.argmax()]]
            pivots = rng.permutation(pivot_candidates)[:PIVOTS]
            distances, is_match = self.compare(pivots, points)
            for pivot, matches in zip(pivots, is_match):
                matches = points[matches & (component[points] != component[pivot])]
                labels_to_merge, first_idx = np.unique(
                    component[matches], return_index=True
                )
                component[np.isin(component, labels_to_merge)] = component[pivot]
                edges.append(
                    np.column_stack(
                        [np.full(len(first_idx), pivot), matches[first_idx]]
                    )
                )
            regions += self._inner_regions(pivots, points, distances)
        return np.concatenate(edges), component

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield both set indices and the distance of every matching pair, batched by pivots.

        A pair may appear more than once, and in either order.
        """
        rng = np.random.default_rng(0)
        regions = [self._linkable()]
        while regions:
            points = regions.pop()
            if len(points) < 2:
                continue
            pivots = rng.permutation(points)[:PIVOTS]
            distances, is_match = self.compare(pivots, points)
            pivot_idx, point_idx = np.nonzero(is_match & (pivots[:, None] != points))
            yield pivots[pivot_idx], points[point_idx], distances[pivot_idx, point_idx]
            regions += self._inner_regions(pivots, points, distances)

    def _linkable(self) -> np.ndarray:
        """Return the indices of sets with enough shared shingles to reach the threshold."""
        return np.flatnonzero(self._similarity.links(self._shared, self._sizes))

    def _inner_regions(
        self, pivots: np.ndarray, points: np.ndarray, distances: np.ndarray
    ) -> list[np.ndarray]:
        """Remove a region's pivots and partition the rest by pivot if that prunes enough pairs."""
        non_pivot = ~np.isin(points, pivots)
        windows = voronoi_windows(distances, self._similarity.radius) & non_pivot
        should_split = (
            windows.sum(axis=1) ** 2
        ).sum() < MAX_SPLIT_PAIR_RATIO * non_pivot.sum() ** 2
        return [points[window] for window in (windows if should_split else [non_pivot])]

    def _codes_of(self, set_indices: np.ndarray) -> np.ndarray:
        return self._codes[
            concat_ranges(self._bounds[set_indices], self._shared[set_indices])
        ]
