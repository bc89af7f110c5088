"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15
_ROWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Codebooks:
    """One codebook for each half of a vector. A cell is a pair of centroids, numbered in row-major order."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def train(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        """Run k-means on each half of the sample vectors. The sample must be in random order."""
        return cls(*(_fit_kmeans(half, num_centroids) for half in _halves(sample)))

    @property
    def cell_count(self) -> int:
        """Total number of cells, including empty ones."""
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        front, back = _halves(vectors)
        return _assign_centroids(front, self.front) * len(
            self.back
        ) + _assign_centroids(back, self.back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending distance (negated inner product), summed over both halves.

        The heap holds only the frontier, so stopping early avoids any work for the remaining cells.
        """
        front_half, back_half = _halves(query)
        front, back = (
            sorted(zip((-codebook @ half).tolist(), range(len(codebook)), strict=True))
            for codebook, half in ((self.front, front_half), (self.back, back_half))
        )
        frontier = [(front[0][0] + back[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield front[row][1] * len(back) + back[column][1]
            if column + 1 < len(back):
                heapq.heappush(
                    frontier, (front[row][0] + back[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(front):
                heapq.heappush(frontier, (front[row + 1][0] + back[0][0], row + 1, 0))


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [(half_squared_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
