"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

from __future__ import annotations

import numpy as np

_ROTATION_STEPS = 3
_MAX_BATCH_COSTS = 2_000_000


class CrossPolytopeHash:
    """Angular LSH with ``tables`` independent hash functions, each with ``2 ** bits`` buckets.

    A vector is rotated pseudo-randomly and assigned to the nearest signed axis. A bucket id concatenates as many of
    these polytope hashes as ``bits`` requires; the last one uses only enough axes to fill the remaining bits.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int) -> None:
        self.tables, self.buckets = tables, 1 << bits
        self._width = 1 << (dimension - 1).bit_length()
        n_full_polytopes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * n_full_polytopes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        shape = (tables, len(self._axes), _ROTATION_STEPS, self._width)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        buckets = np.zeros(len(vectors), np.int64)
        for projections in self._closeness(vectors, table):
            buckets = buckets * projections.shape[1] + projections.argmax(axis=1)
        return buckets

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets for each vector, starting with its own (multi-probe LSH)."""
        batch_size = max(_MAX_BATCH_COSTS // (n_probes * 2 * self._width), 1)
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.vstack([self._probes(batch, table, n_probes) for batch in batches])

    def _probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for projections in self._closeness(vectors, table):
            axis_costs = projections.max(axis=1, keepdims=True) - projections
            combined_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best_indices = np.argsort(combined_costs, axis=1, kind="stable")[
                :, :n_probes
            ]
            prefix_indices, axis_indices = np.divmod(best_indices, axis_costs.shape[1])
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1)
                * axis_costs.shape[1]
                + axis_indices
            )
            costs = np.take_along_axis(combined_costs, best_indices, axis=1)
        return buckets

    def _closeness(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the inner products of the rotated unit vectors with the signed axes of each polytope."""
        unit_vectors = np.zeros((self._width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = vectors.T / np.abs(vectors).max(axis=1)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=0)
        projections = []
        for n_axes, rotation_signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs[:, None])
            projections.append(np.vstack((rotated[:n_axes], -rotated[:n_axes])).T)
        return projections


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Return the orthonormal fast Walsh-Hadamard transform of each column. The row count must be a power of two."""
    result = np.ascontiguousarray(matrix / np.sqrt(len(matrix)))
    for step in range(len(matrix).bit_length() - 1):
        pairs = result.reshape(1 << step, 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result
