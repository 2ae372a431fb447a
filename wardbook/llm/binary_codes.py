"""Binary quantization of unit vectors with random rotations, based on RaBitQ (Gao and Long, 2024).

A code stores the sign bits of a randomly rotated vector and represents the nearest hypercube
vertex. Its correction factor is the cosine similarity between that vertex and the vector. Over
random rotations, vertex / factor is an unbiased estimate of the vector, with an orthogonal error
of norm sqrt(1/factor**2 - 1). Each vector is encoded twice, under independent rotations. The dot
product of one vector's first estimate and another's second is then an unbiased estimate of their
inner product that requires neither original vector.

The codec encodes each unit vector's residual from a centroid and stores the residual norm as a
third factor, so the error shrinks as the vectors cluster more tightly around that centroid.
"""

from dataclasses import dataclass, field

import numpy as np

# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Codec:
    """Quantizer with codes of at least `bits` bits and bounds of `confidence` standard deviations."""

    bits: int = 256
    confidence: float = 5.0
    seed: int = 0
    _cache: dict = field(default_factory=dict, repr=False, compare=False)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each residual row as sign bits, indexed (vector, code, bit), and three factors."""
        bits = max(self.bits, -(-residuals.shape[1] // 8) * 8)
        rotations, _ = self._rotations(bits)
        rotated = (residuals @ rotations[:, : residuals.shape[1]]).swapaxes(0, 1)
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        projections = np.abs(rotated).sum(axis=2) / np.sqrt(bits)
        cosines = np.divide(
            projections, norms, np.ones_like(projections), where=norms > 0
        )
        return rotated > 0, np.hstack([cosines, norms]).astype(np.float32)

    def estimate(self, signs: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return unbiased pairwise cosine estimates for unit vectors that share a centroid."""
        bits, norms = signs.shape[2], factors[:, 2]
        scales = (norms[:, None] / factors[:, :2] / bits**0.5)[:, :, None]
        dequantized = np.where(signs, scales, -scales)
        inner_products = (
            dequantized[:, 0] @ self._rotations(bits)[1] @ dequantized[:, 1].T
        )
        return inner_products + _baseline_cosines(norms)

    def margin(self, factors: np.ndarray, bits: int, cosine: float) -> np.ndarray:
        """Return each estimate's error bound, assuming the true cosine is at least `cosine`."""
        first_sq_error, second_sq_error = np.maximum(factors[:, :2] ** -2 - 1, 0).T
        max_dot = np.outer(factors[:, 2], factors[:, 2])
        min_dot = np.clip(cosine - _baseline_cosines(factors[:, 2]), 0, max_dot)
        variance = (max_dot**2 - min_dot**2) * np.add.outer(
            first_sq_error, second_sq_error
        )
        variance += max_dot**2 * np.outer(first_sq_error, second_sq_error)
        return self.confidence * np.sqrt(variance / (bits - 1)) + _ROUNDING_TOLERANCE

    def _rotations(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return two uniformly random rotation matrices and the relative rotation between them."""
        if bits not in self._cache:
            gaussian = np.random.default_rng([self.seed, bits]).normal(
                size=(2, bits, bits)
            )
            q, r = np.linalg.qr(gaussian)
            rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            self._cache[bits] = rotations, (rotations[0].T @ rotations[1]).astype(
                np.float32
            )
        return self._cache[bits]


def _baseline_cosines(norms: np.ndarray) -> np.ndarray:
    """Return the pairwise offsets that convert residual inner products to cosine similarities."""
    offsets = (1 - norms**2) / 2
    return np.add.outer(offsets, offsets)
