"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

See Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015. Three rounds of random
sign flips and a fast Hadamard transform approximate a random rotation. Each hash is the signed axis
nearest to the rotated unit vector, and each table concatenates several hashes into a bucket id,
called a *cell*.
"""

import math
from dataclasses import dataclass

import numpy as np

_SIGN_FLIP_ROUNDS = 3
# Pad vectors to this width: in fewer dimensions, sign flips produce too few distinct rotations.
_MIN_WIDTH = 16


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis.

    The length of that axis must be a power of two.
    """
    width = len(values)
    result = values.copy()
    block_count = 1
    while block_count < width:
        halves = result.reshape(block_count, 2, values.size // (2 * block_count))
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        block_count *= 2
    return result / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """A set of cross-polytope LSH tables.

    Hash ``h`` applies the sign flips ``signs[h, flip, :, table]`` and uses the first ``axes[h]``
    axes of the rotated vector.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, tables: int, cells: float, seed: int
    ) -> "CrossPolytopeTables":
        """Generate random hash tables with approximately ``cells`` cells each (at least two)."""
        width = max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
        full_hashes, extra_bits = divmod(
            round(math.log2(max(cells, 2))), width.bit_length()
        )
        axis_counts = [width] * full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (len(axis_counts), _SIGN_FLIP_ROUNDS, width, tables)
        signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        return cls(signs, tuple(axis_counts))

    @property
    def table_count(self) -> int:
        """The number of independent hash tables."""
        return self.signs.shape[-1]

    @property
    def cells_per_table(self) -> int:
        """The number of cells in each table. Cell ids are consecutive across all tables."""
        return math.prod(2 * count for count in self.axes)

    def only(self, table_indices: range) -> "CrossPolytopeTables":
        """Return a subset of the tables, with cell ids renumbered from 0."""
        return CrossPolytopeTables(self.signs[..., table_indices], self.axes)

    def nearest_cells(self, vectors: np.ndarray, probe_count: int) -> np.ndarray:
        """Return the cells to probe for each vector and table.

        The vector's own cell comes first, followed by those most likely to contain its neighbours.
        Cells are ranked by the sum of the vector's projections onto their signed axes.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        shape = (len(vectors), self.table_count, 1)
        scores = np.zeros(shape, np.float32)
        cells = np.broadcast_to(np.arange(self.table_count)[:, None], shape)
        for signs, axis_count in zip(self.signs, self.axes):
            rotated = _rotate(unit_vectors, signs)[:, :, :axis_count]
            projections = np.concatenate([rotated, -rotated], axis=2)
            candidate_scores = (scores[..., None] + projections[:, :, None]).reshape(
                *shape[:2], -1
            )
            top_indices = _top_k_indices(candidate_scores, probe_count)
            scores = np.take_along_axis(candidate_scores, top_indices, axis=2)
            prefix_indices, vertices = np.divmod(top_indices, 2 * axis_count)
            cells = (
                np.take_along_axis(cells, prefix_indices, axis=2) * 2 * axis_count
                + vertices
            )
        return cells


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply each table's rotation to each vector, returning shape (vector, table, axis)."""
    rotated = np.zeros((signs.shape[1], 1, len(unit_vectors)), np.float32)
    rotated[: unit_vectors.shape[1], 0] = unit_vectors.T
    for flip in signs:
        rotated = hadamard(rotated * flip[:, :, None])
    return rotated.T


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=-1, keepdims=True)
    return np.argsort(-scores, axis=-1, kind="stable")[..., :k]
