"""Exact nearest-neighbour search over a codebook, with a cached candidate list per grid cell.

An entry is *dominated* in a cell if its minimum distance to the cell's bounding box exceeds another
entry's maximum distance. It can be pruned, as it is never nearest, or tied, for a point in the box.
"""

from math import isqrt

import numpy as np

from wardbook.llm.arrays import find_run_starts, splitmix64

MAX_CACHED_CELLS = 2**15
MAX_COORDINATE = 2**61
MAX_DISTANCE = 2**63 - 1


class GridSearch:
    """Searches a codebook of integer `entries`, caching candidates for up to `cache_size` cells.

    `cell_width` defaults to half the median nearest-neighbour distance between entries. Neither
    setting affects the results. Cache hits are frequent enough to help up to about eight dimensions.

    The grid covers the range in which squared distances fit in 64 bits. Points and entries outside
    it, up to `MAX_COORDINATE`, take no part in pruning and use arbitrary-precision integers.
    """

    def __init__(
        self,
        entries: np.ndarray,
        cell_width: int | None = None,
        cache_size: int = MAX_CACHED_CELLS,
    ) -> None:
        self._entries = entries
        self._reach = isqrt(2**59 // entries.shape[1])
        self._on_grid = self._within_reach(entries)
        self._width = min(
            cell_width or _default_cell_width(entries[self._on_grid]), self._reach
        )
        # Each slot stores its cell's coordinates, so a hash collision evicts, never a false hit.
        self._cells = np.full(
            (cache_size, entries.shape[1]), np.iinfo(np.int32).min, np.int32
        )
        self._shortlists = np.zeros((cache_size, -(-len(entries) // 8)), np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance to it.

        Ties go to the lowest index. Distances are capped at `MAX_DISTANCE`.
        """
        if self._on_grid.all() and np.abs(points).max(initial=0) <= self._reach:
            return self._nearest_among(points, self.shortlists(points), np.int64)
        in_bounds = self._within_reach(points)
        candidates = np.ones((len(points), len(self._entries)), bool)
        candidates[in_bounds] = self.shortlists(points[in_bounds])
        nearest_idx, distances = self._nearest_among(points, candidates, object)
        return nearest_idx, np.minimum(distances, MAX_DISTANCE).astype(np.int64)

    def _nearest_among(
        self, points: np.ndarray, candidates: np.ndarray, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_idx = np.flatnonzero(candidates)
        point_idx = flat_idx // len(self._entries)
        entry_idx = flat_idx - point_idx * len(self._entries)
        diffs = points.take(point_idx, axis=0)
        diffs -= self._entries.take(entry_idx, axis=0)
        diffs = diffs.astype(dtype, copy=False)
        distances = np.einsum("ij,ij->i", diffs, diffs)
        min_distances = np.minimum.reduceat(distances, find_run_starts(point_idx))
        tied = np.flatnonzero(distances == min_distances[point_idx])
        return entry_idx[tied[find_run_starts(point_idx[tied])]], min_distances

    def shortlists(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the non-dominated entries for each point, which must be on the grid."""
        cells = points // self._width
        hashes = np.zeros(len(points), np.uint64)
        for cell_coords in cells.T:
            hashes = splitmix64(hashes + cell_coords.view(np.uint64) + np.uint64(1))
        slots = (hashes % np.uint64(len(self._cells))).astype(np.intp)

        packed_masks = np.empty((len(points), self._shortlists.shape[1]), np.uint8)
        pending = np.arange(len(points))
        while len(pending):
            packed_masks[pending] = self._shortlists.take(slots, axis=0)
            is_miss = (self._cells.take(slots, axis=0) != cells).any(axis=1)
            pending = pending[is_miss]
            slots = slots[is_miss]
            cells = cells[is_miss]
            unique_slots, first_idx = np.unique(slots, return_index=True)
            self._cells[unique_slots] = cells[first_idx]
            self._shortlists[unique_slots] = np.packbits(
                self._undominated(cells[first_idx]), axis=1
            )
        return np.unpackbits(packed_masks, axis=1, count=len(self._entries)).view(bool)

    def _within_reach(self, points: np.ndarray) -> np.ndarray:
        return np.abs(points).max(axis=1) <= self._reach

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        entries = self._entries[self._on_grid]
        min_dist, max_dist = np.zeros((2, len(cells), len(entries)), np.int64)
        for cell_coords, entry_coords in zip(cells.T, entries.T):
            unique_coords, inverse = np.unique(cell_coords, return_inverse=True)
            gap_below = unique_coords[:, None] * self._width - entry_coords
            gap_above = 1 - self._width - gap_below
            min_dist += (np.maximum(np.maximum(gap_below, gap_above), 0) ** 2)[inverse]
            max_dist += (np.minimum(gap_below, gap_above) ** 2)[inverse]
        candidates = np.ones((len(cells), len(self._entries)), bool)
        candidates[:, self._on_grid] = min_dist <= max_dist.min(
            1, keepdims=True, initial=MAX_DISTANCE
        )
        return candidates


def _default_cell_width(entries: np.ndarray) -> int:
    distinct = np.unique(entries, axis=0)
    if len(distinct) < 2:
        return MAX_COORDINATE
    nn_distances = [
        np.partition(np.linalg.norm(distinct - entry, axis=1), 1)[1]
        for entry in distinct
    ]
    return max(int(np.median(nn_distances) / 2), 1)
