"""Many short integer arrays kept as one, and the texts' words that they belong to."""

from __future__ import annotations

import numpy as np


class Ragged:
    """A growing list of integer arrays, stored end to end."""

    def __init__(self, dtype):
        self.values = np.empty(0, dtype)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append arrays given end to end with their lengths."""
        lengths = np.asarray(lengths, np.int64)
        starts = len(self.values) + np.cumsum(lengths) - lengths
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, np.asarray(values, self.values.dtype)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays with these numbers end to end, and their lengths."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[numbers] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.values[places], lengths


class Numbered(dict):
    """Numbers each new key in the order of arrival and remembers the new ones in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.fresh.append(key)
        return number
