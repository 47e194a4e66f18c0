"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

Each hash function rotates a vector with three rounds of random sign flips and Hadamard transforms, then
returns the nearest signed axis. Each table concatenates several such hashes (Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance", 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Parameters for a set of cross-polytope LSH tables.

    ``signs`` has shape (tables, hashes, rounds, dimensions). ``axes`` holds the number of axes used by each
    hash function in a table.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, num_tables: int, buckets: float, seed: int
    ) -> CrossPolytopeTables:
        """Generate random tables with at least ``buckets`` buckets each.

        Each table has one or more full-dimension hashes, optionally followed by one that uses fewer axes.
        """
        padded_dim = 2 ** (dimensions - 1).bit_length()
        axes = [padded_dim]
        while (
            remaining_factor := buckets / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(min(math.ceil(remaining_factor / 2), padded_dim))
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (num_tables, len(axes), _ROUNDS, padded_dim)
        )
        return cls(signs, tuple(axes))

    @property
    def width(self) -> int:
        """The vector dimension after zero-padding to a power of two."""
        return self.signs.shape[-1]

    @property
    def bucket_count(self) -> int:
        """The number of buckets per table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets per vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables. A beam search extends the best partial combinations one hash at a time.
        """
        table_probes = []
        for table_idx in range(len(self.signs)):
            buckets = np.full((len(unit_vectors), 1), table_idx)
            scores = np.zeros((len(unit_vectors), 1), np.float32)
            for projections in self._projections(unit_vectors, table_idx):
                top_axes = _top_k_indices(projections, num_probes)
                candidate_scores = (
                    scores[:, :, None]
                    + np.take_along_axis(projections, top_axes, 1)[:, None, :]
                )
                candidate_buckets = (
                    buckets[:, :, None] * projections.shape[1] + top_axes[:, None, :]
                )
                candidate_scores = candidate_scores.reshape(len(unit_vectors), -1)
                candidate_buckets = candidate_buckets.reshape(len(unit_vectors), -1)
                top_indices = _top_k_indices(candidate_scores, num_probes)
                buckets = np.take_along_axis(candidate_buckets, top_indices, 1)
                scores = np.take_along_axis(candidate_scores, top_indices, 1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _projections(
        self, unit_vectors: np.ndarray, table_idx: int
    ) -> Iterator[np.ndarray]:
        """Yield the projections of the rotated vectors onto the signed axes for each hash function in a table."""
        for hash_signs, num_axes in zip(self.signs[table_idx], self.axes):
            rotated = np.array(unit_vectors.T, np.float32, order="C")
            for round_signs in hash_signs:
                rotated *= round_signs[:, None]
                apply_hadamard_transform(rotated)
            yield np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T


def apply_hadamard_transform(matrix: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column in place."""
    for level in range(len(matrix).bit_length() - 1):
        upper, lower = matrix.reshape(2**level, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
