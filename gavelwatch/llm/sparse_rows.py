"""Minimal compressed sparse row (CSR) integer matrices for token alignment, supporting transpose and multiplication."""

from dataclasses import dataclass

import numpy as np

from gavelwatch.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` has ``values[starts[i]:starts[i + 1]]`` at the same slice of ``columns``, sorted ascending."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def covering(cls, lengths: np.ndarray) -> "SparseRows":
        """Build the incidence matrix of consecutive spans: row ``i`` has ones in the next ``lengths[i]`` columns."""
        starts = lengths_to_offsets(lengths)
        return cls(
            starts,
            np.arange(starts[-1]),
            np.ones(starts[-1], np.int32),
            int(starts[-1]),
        )

    @classmethod
    def assigning(
        cls, classes: np.ndarray, weights: np.ndarray, width: int
    ) -> "SparseRows":
        """Build an item-class incidence matrix: each row has its weight in its class's column, or is empty if that is 0."""
        return cls(
            lengths_to_offsets(weights > 0),
            classes[weights > 0],
            weights[weights > 0],
            width,
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> "SparseRows":
        order = np.argsort(self.columns, kind="stable")
        starts = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseRows(starts, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, other: "SparseRows") -> "SparseRows":
        """Multiply using Gustavson's algorithm (1978): each output row is a linear combination of rows of ``other``.

        Vectorized over all rows. The cost scales with the number of scalar multiplications, not the matrix dimensions.
        """
        right_starts = other.starts[self.columns]
        product_counts = other.starts[1:][self.columns] - right_starts
        product_offsets = lengths_to_offsets(product_counts)
        left_indices = np.repeat(np.arange(len(product_counts)), product_counts)
        right_indices = (right_starts - product_offsets[:-1])[left_indices] + np.arange(
            product_offsets[-1]
        )
        rows = self.rows()[left_indices]
        columns = other.columns[right_indices]

        flat_indices = rows * other.width + columns
        order = np.argsort(flat_indices, kind="stable")
        run_starts = np.flatnonzero(np.diff(flat_indices[order], prepend=-1))
        sums = np.diff(
            lengths_to_offsets(
                (self.values[left_indices] * other.values[right_indices])[order]
            )[np.append(run_starts, len(order))]
        )
        starts = lengths_to_offsets(
            np.bincount(rows[run_starts], minlength=self.height)
        )
        return SparseRows(starts, columns[order[run_starts]], sums, other.width)
