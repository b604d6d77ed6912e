"""Cross-polytope locality-sensitive hashing (LSH) for maximum inner product search.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). A unit vector is
pseudo-randomly rotated and hashed to the nearest signed axis. Rows are scaled and augmented with
one extra component to give them unit norm, which reduces maximum inner product search to angular
nearest neighbour search (Neyshabur and Srebro, 2015).
"""

from math import prod

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeHash:
    """LSH with ``tables`` hash functions, each of about ``buckets`` buckets (one polytope minimum).

    Input vectors have ``dimension`` components and a norm of at most ``max_norm``. Bucket IDs are
    unique across tables: the ID modulo ``tables`` is the table index.
    """

    def __init__(
        self, dimension: int, max_norm: float, tables: int, buckets: int, seed: int
    ):
        self.dimension = dimension
        self.max_norm = max_norm
        self.tables = tables
        self._padded = 1 << dimension.bit_length()
        # A bucket combines one vertex from each polytope; the last polytope may use fewer axes.
        self._axes = [self._padded]
        while num_axes := min(buckets // self.buckets // 2, self._padded):
            self._axes.append(num_axes)
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._padded, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return prod(2 * num_axes for num_axes in self._axes)

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket ID in each table."""
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._nearest(np.column_stack([scaled, extra_component]), 1)[:, :, 0]

    def of_queries(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each query's top ``num_probes`` bucket IDs in each table, best first."""
        vectors = vectors[:, : self.dimension]
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        return self._nearest(vectors / np.where(max_abs > 0, max_abs, 1), num_probes)

    def _nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` buckets per vector and table by summed vertex projections."""
        columns = np.zeros((self._padded, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        bucket_ids = []
        for table, rotations in enumerate(self._signs):
            codes = np.zeros((len(vectors), 1), np.int64)
            scores = np.zeros((len(vectors), 1))
            for signs, num_axes in zip(rotations, self._axes):
                rotated = rotate(columns, signs)[:num_axes].T
                vertices, projections = _top_k(np.hstack([rotated, -rotated]), k)
                # Both lists are sorted descending, so a * b - 1 pairs dominate ranks (a, b).
                min_ranks = np.outer(
                    np.arange(codes.shape[1]) + 1, np.arange(projections.shape[1]) + 1
                )
                code_idx, vertex_idx = np.nonzero(min_ranks <= k)
                top_idx, scores = _top_k(
                    scores[:, code_idx] + projections[:, vertex_idx], k
                )
                codes = np.take_along_axis(
                    codes[:, code_idx] * 2 * num_axes + vertices[:, vertex_idx],
                    top_idx,
                    1,
                )
            bucket_ids.append(codes * self.tables + table)
        return np.stack(bucket_ids, axis=1)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with one sign flip and fast Hadamard transform per row of ``signs``."""
    dimension = len(columns)
    for flips in signs:
        columns = columns * (flips * dimension**-0.5)
        for level in range(dimension.bit_length() - 1):
            halves = columns.reshape(dimension >> level + 1, 2, -1)
            low, high = halves[:, 0], halves[:, 1]
            low[:], high[:] = low + high, low - high
    return columns


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest scores, in descending order."""
    if k == 1:
        indices = scores.argmax(axis=1)[:, None]
    else:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(scores, indices, 1)
