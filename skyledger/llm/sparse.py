"""Sparse count matrices in compressed sparse row (CSR) format, with matrix multiplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from skyledger.llm.words import lengths_to_offsets, expand_ranges


@dataclass(frozen=True)
class CsrMatrix:
    """A CSR matrix of positive values.

    Row `i` holds `values[bounds[i]:bounds[i + 1]]`. The same slice of `columns` holds their column
    indices, in ascending order.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, bounds: np.ndarray) -> "CsrMatrix":
        """Build an incidence matrix where row `i` has ones in columns `bounds[i]:bounds[i + 1]`."""
        width = int(bounds[-1])
        return cls(bounds, np.arange(width), np.ones(width, np.int64), width)

    @property
    def height(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.bounds))

    def row_sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.bounds])

    def transposed(self) -> "CsrMatrix":
        order = np.argsort(self.columns, kind="stable")
        bounds = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(bounds, self.rows()[order], self.values[order], self.height)

    def __matmul__(self, right: "CsrMatrix") -> "CsrMatrix":
        """Multiply row by row (Gustavson, "Two fast algorithms for sparse matrices", 1978).

        Each output row is a weighted sum of the rows of `right` selected by the left row's entries.
        The terms are scattered into a dense accumulator, and its non-zero slots are gathered. All
        rows are computed at once, each with its own accumulator spanning only its column range, so
        memory use scales with the bandwidth of the result.
        """
        lengths = np.diff(right.bounds)[self.columns]
        left_idx, right_idx = expand_ranges(right.bounds[self.columns], lengths)
        columns = right.columns[right_idx]
        terms = self.values[left_idx] * right.values[right_idx]

        term_bounds = lengths_to_offsets(lengths)[self.bounds]
        term_counts = np.diff(term_bounds)
        nonempty_rows = np.flatnonzero(term_counts)
        col_start, col_end = np.zeros((2, self.height), np.int64)
        col_start[nonempty_rows] = np.minimum.reduceat(
            columns, term_bounds[nonempty_rows]
        )
        col_end[nonempty_rows] = (
            np.maximum.reduceat(columns, term_bounds[nonempty_rows]) + 1
        )

        acc_offsets = lengths_to_offsets(col_end - col_start)
        shift = acc_offsets[:-1] - col_start
        accumulators = np.zeros(acc_offsets[-1], np.int64)
        np.add.at(accumulators, columns + np.repeat(shift, term_counts), terms)

        bounds = lengths_to_offsets(accumulators > 0)[acc_offsets]
        nonzero_idx = np.flatnonzero(accumulators)
        columns = nonzero_idx - np.repeat(shift, np.diff(bounds))
        return CsrMatrix(bounds, columns, accumulators[nonzero_idx], right.width)

    def product_blocks(
        self, right: "CsrMatrix", terms_per_block: int
    ) -> Iterator[tuple[int, "CsrMatrix"]]:
        """Yield the product as `(start_row, block)` pairs of about `terms_per_block` terms each."""
        term_offsets = lengths_to_offsets(np.diff(right.bounds)[self.columns])[
            self.bounds[:-1]
        ]
        block_bounds = [
            0,
            *(np.flatnonzero(np.diff(term_offsets // terms_per_block)) + 1).tolist(),
            self.height,
        ]
        for start_row, end_row in pairwise(block_bounds):
            bounds = self.bounds[start_row : end_row + 1]
            entries = slice(bounds[0], bounds[-1])
            block = CsrMatrix(
                bounds - bounds[0],
                self.columns[entries],
                self.values[entries],
                self.width,
            )
            yield start_row, block @ right
