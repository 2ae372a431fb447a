"""Banded locality-sensitive hashing (LSH): near vectors share a cell with high probability.

Each label has one centroid per cluster of its vectors. A unit vector is assigned to its nearest
centroid, and replicated as a *guest* to each lower-indexed centroid that a near vector could be
assigned to. The *residual* from the centroid is hashed, since residuals spread in all directions.
In each band, a residual's cell (hash bucket) is the nearest of a set of random directions. This is
cross-polytope LSH (Andoni, 2015).

The smaller a residual's norm, the wider its possible angle to a near vector's residual, and the
more bands it needs. Residuals that exceed their centroid's band limit also go into `INNER_CELL`.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardbook.llm.arrays import to_list_array, counts_to_offsets, splitmix64

INNER_CELL = -1

# Maximum bits from one hash (a direction and its sign). Finer cells combine several hashes.
_BITS_PER_HASH = 11
_MAX_BITS = 8 * _BITS_PER_HASH
_ANGLE_GRID = np.linspace(0, np.pi, 37)
_PROJECTION_BATCH_SIZE = 2**17
_MAX_CENTRES, _LEAST_ROWS_PER_CENTRE = 64, 4


class Plan(NamedTuple):
    """LSH parameters for a label: its centroids, each with hash `bits` and a limit on `bands`."""

    centres: np.ndarray
    bits: np.ndarray
    bands: np.ndarray

    @classmethod
    def one_cell(cls, dimensions: int) -> "Plan":
        """Return a plan that puts all vectors into `INNER_CELL` without centering them."""
        return cls(np.zeros((1, dimensions)), np.zeros(1, int), np.zeros(1, int))


class CentroidAssignments(NamedTuple):
    """Parallel arrays of each assignment's row index, centroid index, guest flag and residual."""

    rows: np.ndarray
    centres: np.ndarray
    are_guests: np.ndarray
    residuals: np.ndarray


@dataclass(frozen=True)
class Bands:
    """An LSH scheme with a false negative rate of at most `miss_rate` at cosine `threshold`.

    `log_chances` holds the log collision probability of two residuals, by hash bits and angle.
    """

    threshold: float
    miss_rate: float
    seed: int
    log_chances: np.ndarray

    @classmethod
    def at(cls, threshold: float, miss_rate: float, seed: int = 0) -> "Bands":
        """Compute collision probabilities by integrating over both projections on the chosen direction."""
        magnitudes = np.arange(0.025, 6, 0.05)
        probs = np.ones((_BITS_PER_HASH + 1, len(_ANGLE_GRID)))
        squares = np.add.outer(magnitudes**2, magnitudes**2)
        products = np.outer(magnitudes, magnitudes)
        for column, angle in enumerate(_ANGLE_GRID[1:-1], start=1):
            same_sign, opposite_sign = (
                np.exp(
                    (sign * np.cos(angle) * products - squares / 2) / np.sin(angle) ** 2
                )
                for sign in (1, -1)
            )
            total = (same_sign + opposite_sign).sum()
            # Probability that both projections are smaller in magnitude on another direction.
            joint_cdf = (same_sign + opposite_sign) / total
            for axis in (0, 1):
                joint_cdf = joint_cdf.cumsum(axis) - joint_cdf / 2
            for bits in range(1, _BITS_PER_HASH + 1):
                n_directions = 2 ** (bits - 1)
                probs[bits, column] = (
                    n_directions
                    * (same_sign * joint_cdf ** (n_directions - 1)).sum()
                    / total
                )
        probs[1:, -1] = 0
        return cls(threshold, miss_rate, seed, np.log(probs.clip(1e-300, 1)))

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance between unit vectors that meet the cosine threshold."""
        return (2 - 2 * self.threshold) ** 0.5 + 1e-7

    def chance(self, bits: int, angles: np.ndarray) -> np.ndarray:
        """Return the single-band collision probability of two residuals at each angle."""
        return np.exp(
            np.interp(
                angles,
                _ANGLE_GRID,
                self.log_chances[_split_hash_bits(bits)].sum(axis=0),
            )
        )

    def needed(self, bits: int, norms: np.ndarray) -> np.ndarray:
        """Return the number of bands needed to meet the miss rate for each residual norm."""
        sines = self.reach / norms.clip(self.reach)
        max_angles = np.where(sines < 1, np.arcsin(sines), np.pi)
        log_miss_probs = np.log1p(-self.chance(bits, max_angles).clip(1e-12, 1 - 1e-12))
        return np.ceil(np.log(self.miss_rate) / log_miss_probs).astype(np.int64)

    def plan(self, sample: np.ndarray, n_rows: int, cell_rows: int) -> Plan:
        """Choose a plan for a label with `n_rows` unit vectors. This affects cost, not miss rate.

        Uses enough hash bits for a vector to collide with at most `cell_rows` false positives,
        as estimated from pairs in `sample`. Uses no bands if an all-pairs comparison is cheaper.
        """
        candidates = []
        for centroids in (
            sample.mean(axis=0, keepdims=True),
            _fit_centroids(sample, 3 * self.reach),
        ):
            assignments = self._visits(sample, centroids)
            groups = (
                assignments.residuals[assignments.centres == i]
                for i in range(len(centroids))
            )
            costs, *params = zip(
                *(
                    self._tune(group, n_rows / len(sample), cell_rows)
                    for group in groups
                )
            )
            candidates.append((sum(costs), Plan(centroids, *map(np.array, params))))
        return min(candidates, key=lambda candidate: candidate[0])[1]

    def deal(
        self, unit_vectors: np.ndarray, plan: Plan
    ) -> tuple[CentroidAssignments, pa.ListArray]:
        """Assign unit vectors to centroids and return the assignments with their `cells`."""
        assignments = self._visits(unit_vectors, plan.centres)
        sort_order = np.argsort(plan.bits[assignments.centres], kind="stable")
        assignments = CentroidAssignments(
            *(column[sort_order] for column in assignments)
        )
        bits = plan.bits[assignments.centres]
        max_bands = plan.bands[assignments.centres]
        groups = ((n_bits, bits == n_bits) for n_bits in np.unique(bits))
        cells = [
            self.cells(assignments.residuals[mask], n_bits, max_bands[mask])
            for n_bits, mask in groups
        ]
        return assignments, pa.concat_arrays(cells)

    def cells(
        self, residuals: np.ndarray, bits: int, max_bands: np.ndarray | int
    ) -> pa.ListArray:
        """Return each residual's cell per band, plus `INNER_CELL` if it needs more than `max_bands`."""
        required = self.needed(bits, np.linalg.norm(residuals, axis=1))
        n_bands = np.minimum(required, max_bands)
        offsets = counts_to_offsets(np.minimum(required, max_bands + 1))
        cells = np.full(offsets[-1], INNER_CELL, np.int32)
        residuals = residuals.astype(np.float32)
        for band in range(n_bands.max()):
            rows = np.flatnonzero(n_bands > band)
            rng = np.random.default_rng([self.seed, band, 1])
            hashes = np.zeros(len(rows), np.uint64)
            for hash_bits in _split_hash_bits(bits):
                shape = residuals.shape[1], 2 ** (hash_bits - 1)
                direction_ids = _cross_polytope_hash(
                    residuals[rows], rng.standard_normal(shape, np.float32)
                )
                hashes = splitmix64(hashes + direction_ids)
            cells[offsets[rows] + band] = hashes >> 33
        return to_list_array(cells, offsets)

    def _visits(
        self, unit_vectors: np.ndarray, centroids: np.ndarray
    ) -> CentroidAssignments:
        """Assign each vector to its nearest centroid, and as a guest to lower-indexed ones.

        A near vector can belong to another centroid only if the boundary with it is within `reach`.
        """
        sq_dists = _squared_distances(unit_vectors, centroids)
        nearest = sq_dists.argmin(axis=1)
        centroid_dists = np.sqrt(_squared_distances(centroids, centroids))
        in_range = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= 2 * self.reach * centroid_dists[nearest]
        )
        rows, assigned = np.nonzero(
            in_range & (np.arange(len(centroids)) <= nearest[:, None])
        )
        return CentroidAssignments(
            rows,
            assigned,
            assigned < nearest[rows],
            unit_vectors[rows] - centroids[assigned],
        )

    def _tune(
        self, residuals: np.ndarray, sample_weight: float, cell_rows: int
    ) -> tuple[float, int, int]:
        """Return a centroid's cost, bits and band limit. Each residual represents `sample_weight` rows."""
        norms = np.linalg.norm(residuals, axis=1).clip(1e-12)
        is_distant = _squared_distances(residuals, residuals) > self.reach**2
        left, right = np.nonzero(np.triu(is_distant, 1))
        cosines = (residuals @ residuals.T)[left, right] / (norms[left] * norms[right])
        counts, edges = np.histogram(np.arccos(cosines.clip(-1, 1)), 180, (0, np.pi))
        pair_weight = 2 * sample_weight / max(len(residuals) - 1, 1)
        for bits in range(1, _MAX_BITS + 1):
            false_positives = pair_weight * counts @ self.chance(bits, edges[:-1])
            if false_positives <= cell_rows:
                break

        required = self.needed(bits, norms)
        band_limits = np.unique([0, *required, 2 * required.max(initial=0)])[::-1]
        pair_bands = np.sort(np.minimum(required[left], required[right]))
        inner_cost = pair_weight * (
            len(pair_bands) - np.searchsorted(pair_bands, band_limits, side="right")
        )
        n_cell_entries = np.minimum.outer(band_limits, required).sum(
            axis=1, dtype=float
        )
        costs = n_cell_entries * cell_rows + inner_cost * len(residuals)
        return costs.min(), bits, band_limits[costs.argmin()]


def _fit_centroids(sample: np.ndarray, min_distance: float) -> np.ndarray:
    """Run k-means with farthest-point seeding, dropping clusters that are small or near a larger one."""
    centroids = sample[:1]
    while len(centroids) < min(_MAX_CENTRES, len(sample) // _LEAST_ROWS_PER_CENTRE):
        farthest = _squared_distances(sample, centroids).min(axis=1).argmax()
        centroids = np.vstack([centroids, sample[farthest]])
    for _ in range(5):
        cluster_ids = _squared_distances(sample, centroids).argmin(axis=1)
        largest, *others = (
            sample[cluster_ids == i] for i in np.argsort(-np.bincount(cluster_ids))
        )
        centroids = largest.mean(axis=0, keepdims=True)
        for mean in (
            cluster.mean(axis=0)
            for cluster in others
            if len(cluster) >= _LEAST_ROWS_PER_CENTRE
        ):
            if np.linalg.norm(centroids - mean, axis=1).min() > min_distance:
                centroids = np.vstack([centroids, mean])
    return centroids


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1))
    return (sq_norm_sums - 2 * left @ right.T).clip(0)


def _split_hash_bits(bits: int) -> list[int]:
    return [
        min(remaining, _BITS_PER_HASH) for remaining in range(bits, 0, -_BITS_PER_HASH)
    ]


def _cross_polytope_hash(residuals: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Hash each residual to the direction and sign of its largest absolute projection."""
    hashes = []
    batch_size = _PROJECTION_BATCH_SIZE // directions.shape[1]
    for start in range(0, len(residuals), batch_size):
        projections = residuals[start : start + batch_size] @ directions
        max_indices = np.abs(projections).argmax(axis=1)
        hashes.append(
            2 * max_indices
            + (projections[np.arange(len(max_indices)), max_indices] > 0)
        )
    return np.concatenate(hashes).astype(np.uint64) + np.uint64(1)
