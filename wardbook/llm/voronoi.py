"""Voronoi partitioning of sets by Jaccard distance, and an exact join for task-sized regions.

Pivots are chosen from a region's members, and each member's home cell is that of its nearest pivot.
By the triangle inequality, a member can be within distance e of a member of another cell only if
that cell's pivot is at most 2e farther away than its own. The member is replicated into every
lower-numbered cell within this margin, and each cell is then treated as a region recursively.

Each pair must be evaluated exactly once, so members carry exclusion tags called `marks`. Pairs that
share a mark are skipped because they are evaluated elsewhere. All replicas in a cell share a mark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wardbook.llm.linking import summarize_links

# A cell that retains more than this fraction of its region is not split further.
UNSPLITTABLE_RATIO = 0.8

# Cell 0 has a virtual pivot at this distance from every set. It collects outliers that are far
# from all real pivots, which would otherwise fall within the replication margin of every cell.
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9
_MAX_CHUNK_CELLS = 2**22


@dataclass(frozen=True)
class VoronoiPartitioner:
    """Links sets with similarity of at least `threshold`. Other settings affect only performance."""

    threshold: Fraction
    pivots: int = 16
    leaf_members: int = 16

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.threshold)

    def place(self, sets: pa.ChunkedArray, candidates: pa.ChunkedArray) -> dict:
        """Assign sets to candidate pivots and return the `home`, `cells` and `central` columns.

        `central` flags sets so close to their pivot that any two in the same cell are linked.
        """
        home_cells, cell_mask, home_distances = self._cells(
            _list_column_to_arrays(sets),
            self._spread_out(_list_column_to_arrays(candidates)),
        )
        cell_lists = pa.array(
            [np.flatnonzero(row) for row in cell_mask], pa.list_(pa.int64())
        )
        is_central = (home_cells > 0) & (home_distances <= self.radius / 2 - _EPSILON)
        return {"home": home_cells, "cells": cell_lists, "central": is_central}

    def join(self, region: pa.Table) -> pa.Table:
        """Return a summary of all links between members that do not share a mark."""
        region = region.sort_by("member")
        candidate_pairs = (
            _intersection_sizes(_list_column_to_arrays(region["marks"])) == 0
        )
        np.fill_diagonal(candidate_pairs, False)
        adjacency = np.zeros_like(candidate_pairs)
        for indices, links in self._leaves(
            _list_column_to_arrays(region["shingles"]), candidate_pairs
        ):
            adjacency[np.ix_(indices, indices)] |= links
        return summarize_links(
            region["member"].to_numpy(), region["copies"].to_numpy(), adjacency
        )

    def _leaves(
        self, sets: np.ndarray, candidate_pairs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split while that reduces comparisons, yielding each leaf's member indices and links."""
        stack = [(np.arange(len(sets)), candidate_pairs, True)]
        while stack:
            indices, candidate_pairs, is_splittable = stack.pop()
            if not candidate_pairs.any():
                continue
            if is_splittable and len(indices) > self.leaf_members:
                pivots = self._spread_out(
                    sets[indices[:: -(-len(indices) // self.pivots)]]
                )
                home_cells, cell_mask, _ = self._cells(sets[indices], pivots)
                if (cell_mask.sum(axis=0) ** 2).sum() <= len(indices) ** 2:
                    for cell, in_cell in enumerate(cell_mask.T):
                        is_replica = home_cells[in_cell] != cell
                        cell_pairs = candidate_pairs[
                            np.ix_(in_cell, in_cell)
                        ] & ~np.outer(is_replica, is_replica)
                        stack.append(
                            (
                                indices[in_cell],
                                cell_pairs,
                                in_cell.mean() <= UNSPLITTABLE_RATIO,
                            )
                        )
                    continue
            intersection = _intersection_sizes(sets[indices])
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            is_similar = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            yield indices, candidate_pairs & is_similar

    def _spread_out(self, candidates: np.ndarray) -> np.ndarray:
        """Drop candidate pivots whose cell would be fully replicated into an earlier pivot's cell."""
        distances = _jaccard_distances(candidates, candidates)
        selected = []
        for index, row in enumerate(distances):
            if (row[selected] > 2 * self.radius).all():
                selected.append(index)
        return candidates[selected]

    def _cells(self, sets: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each set's home cell, cell membership mask and distance to its home pivot."""
        distances = np.insert(
            _jaccard_distances(sets, pivots), 0, _OUTER_DISTANCE, axis=1
        )
        home_cells = distances.argmin(axis=1)
        home_distances = distances.min(axis=1)
        within_margin = (
            distances - home_distances[:, None] <= 2 * self.radius + _EPSILON
        )
        return (
            home_cells,
            within_margin & (np.arange(len(pivots) + 1) <= home_cells[:, None]),
            home_distances,
        )


def _list_column_to_arrays(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list column to a NumPy array of arrays."""
    return column.combine_chunks().to_numpy(zero_copy_only=False)


def _flatten_sets(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated elements, the set index of each element and the size of each set."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (
        np.concatenate([sizes[:0], *sets]),
        np.repeat(np.arange(len(sets)), sizes),
        sizes,
    )


def _jaccard_distances(sets: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute set-to-pivot Jaccard distances. Each pivot must be sorted and non-empty."""
    elements, set_indices, sizes = _flatten_sets(sets)
    distances = np.empty((len(sets), len(pivots)))
    for column, pivot in enumerate(pivots):
        in_pivot = pivot.take(np.searchsorted(pivot, elements), mode="clip") == elements
        intersection = np.bincount(set_indices[in_pivot], minlength=len(sets))
        distances[:, column] = 1 - intersection / (sizes + len(pivot) - intersection)
    return distances


def _intersection_sizes(sets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices."""
    elements, set_indices, sizes = _flatten_sets(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = set_indices[order]
    repeats_previous = np.zeros(len(elements) + 1, bool)
    repeats_previous[1:-1] = elements[1:] == elements[:-1]
    is_shared = repeats_previous[:-1] | repeats_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~repeats_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_width = max(_MAX_CHUNK_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersection, sizes)
    return intersection
