"""Character n-grams of many texts at once, as packed integers.

Texts become one flat array of UTF-16 units with three zero units before
each text, so the four units that end at any position pack into one 64-bit
integer.  Long texts need no special case: work proceeds in windows over the
flat array, whatever text a window starts or ends in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

UNIT_BITS = 16
PAD_UNITS = 3
WINDOW_UNITS = 1 << 20
#: Characters of the texts that are flattened at once; a longer text stands alone.
PORTION_CHARS = 1 << 21


def portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Cut a list of texts into lists of a bounded total length."""
    portion, chars = [], 0
    for text in texts:
        portion.append(text)
        chars += len(text or "")
        if chars >= PORTION_CHARS:
            yield portion
            portion, chars = [], 0
    if portion:
        yield portion


class FlatTexts:
    """The units of several texts in one array, and where each text lies."""

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").encode("utf-16-le", "surrogatepass") for t in texts]
        pad = b"\0\0" * PAD_UNITS
        self.units = np.frombuffer(pad.join([b"", *encoded]), dtype=np.uint16)
        self.lengths = np.fromiter((len(b) // 2 for b in encoded), np.int64, len(encoded))
        self.ends = np.cumsum(self.lengths + PAD_UNITS)
        self.starts = self.ends - self.lengths

    def windows(self) -> Iterator[tuple[int, int]]:
        """Ranges of positions that cover the array after its first padding."""
        for begin in range(PAD_UNITS, len(self.units), WINDOW_UNITS):
            yield begin, min(begin + WINDOW_UNITS, len(self.units))

    def packed(self, begin: int, end: int, order: int = 4) -> np.ndarray:
        """For each position of a window, the ``order`` units that end there."""
        grams = self.units[begin:end].astype(np.uint64)
        for back in range(1, order):
            older = self.units[begin - back : end - back].astype(np.uint64)
            grams |= older << np.uint64(UNIT_BITS * back)
        return grams

    def add_sums(self, sums: np.ndarray, values: np.ndarray, begin: int, end: int) -> None:
        """Add a window's per-position values to the sum of the text each lies in."""
        first = np.searchsorted(self.ends, begin, side="right")
        last = np.searchsorted(self.starts, end, side="left")
        running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        low = np.clip(self.starts[first:last], begin, end) - begin
        high = np.clip(self.ends[first:last], begin, end) - begin
        sums[first:last] += running[high] - running[low]
