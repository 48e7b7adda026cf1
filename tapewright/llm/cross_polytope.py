"""Cross-polytope LSH: hash a vector to the nearest signed axis after a random rotation.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

import math
from collections.abc import Iterator

import numpy as np

_ROUNDS = 3
_SCORES_PER_BATCH = 1 << 21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column of length 2^n."""
    length, half = len(columns), 1
    while half < length:
        upper, lower = columns.reshape(length // (2 * half), 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
        half = 2 * half
    return columns.reshape(length, -1) / np.sqrt(length)


class CrossPolytopeHash:
    """LSH tables with at least `2 ** n_bits` buckets for vectors of up to `dimension` components.

    A bucket is a vertex of one full cross-polytope, combined with vertices of additional polytopes
    if more bits are needed. The last of these may use only a subset of the axes. Each polytope has
    its own rotation: three rounds of random sign flips and a Hadamard transform.
    """

    def __init__(self, dimension: int, n_bits: int, n_tables: int, seed: int):
        self.n_tables = n_tables
        self._width = 1 << (dimension - 1).bit_length()
        full_bits = self._width.bit_length()
        self._axes = [
            1 << min(bits_left, full_bits) - 1
            for bits_left in range(max(n_bits, full_bits), 0, -full_bits)
        ]
        self.n_buckets = math.prod(2 * n_axes for n_axes in self._axes)
        shape = (n_tables, len(self._axes), _ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest bucket keys per vector and table, its own bucket first."""
        batch_size = max(1, _SCORES_PER_BATCH // (2 * self._width * n_probes))
        batches = [
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        ]
        keys_by_table = [
            np.concatenate(
                [self._nearest_buckets(batch, table, n_probes) for batch in batches]
            )
            for table in range(self.n_tables)
        ]
        return np.stack(keys_by_table, axis=1)

    def _nearest_buckets(
        self, vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Use beam search to find the buckets with the highest sum of vertex dot products."""
        scores = np.zeros((len(vectors), 1))
        keys = np.full((len(vectors), 1), table)
        for products in self._vertex_products(vectors, table):
            vertices = np.arange(products.shape[1])
            scores = (scores[:, :, None] + products[:, None, :]).reshape(
                len(vectors), -1
            )
            keys = (keys[:, :, None] * len(vertices) + vertices).reshape(
                len(vectors), -1
            )
            if n_probes == 1:
                best = scores.argmax(axis=1, keepdims=True)
            else:
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            scores = np.take_along_axis(scores, best, 1)
            keys = np.take_along_axis(keys, best, 1)
        return keys

    def _vertex_products(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        for n_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
