"""Sparse matrices of small counts in compressed rows, and their product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Row ``i`` has ``counts[starts[i]:starts[i + 1]]`` in the columns listed at the same places."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> Rows:
        """A matrix with a one for each (row, column) given."""
        order = np.argsort(rows, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))])
        return cls(starts, columns[order], np.ones(len(rows), np.int64), width)

    def entries(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Rows) -> Rows:
        """The product, row by row: each entry of a row adds its multiple of one row of ``other``."""
        met = np.diff(other.starts)[self.columns]
        ends = np.cumsum(met)
        places = np.repeat(other.starts[self.columns] - (ends - met), met) + np.arange(ends[-1] if len(ends) else 0)
        cells = np.repeat(self.entries(), met) * other.width + other.columns[places]
        order = np.argsort(cells, kind="stable")
        cells, counts = cells[order], (np.repeat(self.counts, met) * other.counts[places])[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        cells, counts = cells[first], np.add.reduceat(counts, first) if len(first) else counts
        rows, columns = np.divmod(cells, max(other.width, 1))
        starts = np.searchsorted(rows, np.arange(len(self.starts)))
        return Rows(starts, columns, counts, other.width)
