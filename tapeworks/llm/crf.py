"""A small linear-chain conditional random field in numpy.

Sequences are lists of tokens, each a list of feature names.  Features are
hashed into a fixed number of weights, so a model's size is known beforehand.
Label 0 is the outside; every sequence starts and ends next to it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

WEIGHTS = 1 << 14


def _padded(sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features (token, feature), with each token's sequence and step."""
    tokens = [token for sequence in sequences for token in sequence]
    width = max(map(len, tokens), default=1)
    hashed = np.full((len(tokens), width), WEIGHTS)  # the last weight stays zero
    for row, token in zip(hashed, tokens, strict=True):
        row[: len(token)] = [zlib.crc32(name.encode("utf-8", "surrogatepass")) % WEIGHTS for name in token]
    lengths = np.array([len(s) for s in sequences], dtype=np.int64)
    which = np.repeat(np.arange(len(sequences)), lengths)
    step = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return hashed, which, step


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Crf:
    """Weights of features (feature, label) and of neighbouring labels (from, to)."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, sequences: list[list[list[str]]]) -> list[list[int]]:
        """The most likely labels of each sequence, by Viterbi over all sequences at once."""
        sequences = [s for s in sequences]
        if not any(sequences):
            return [[] for _ in sequences]
        hashed, which, step = _padded(sequences)
        scores = self.emit[hashed].sum(axis=1)
        first = np.flatnonzero(step == 0)
        lengths = np.bincount(which, minlength=len(sequences))
        lengths = lengths[lengths > 0]
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        running = [int((lengths > t).sum()) for t in range(int(lengths[0]))]
        best = self.move[0] + scores[first]
        came_from = np.zeros(scores.shape, dtype=np.int64)
        for t, n in enumerate(running[1:], 1):
            through = best[:n, :, None] + self.move
            came_from[first[:n] + t] = through.argmax(axis=1)
            best[:n] = through.max(axis=1) + scores[first[:n] + t]
        state = (best + self.move[:, 0]).argmax(axis=1)
        labels = np.zeros(len(scores), dtype=np.int64)
        for t in range(len(running) - 1, -1, -1):
            rows = first[: running[t]] + t
            labels[rows] = state[: running[t]]
            state[: running[t]] = came_from[rows, state[: running[t]]]
        found = iter(labels.tolist())
        return [[next(found) for _ in s] for s in sequences]


def train(sequences: list[list[list[str]]], labels: list[list[int]], n_labels: int, steps: int = 200, rate: float = 0.2, decay: float = 1e-3) -> Crf:
    """Fit a model by gradient ascent on the likelihood of labelled sequences."""
    hashed, which, step = _padded(sequences)
    gold = np.array([label for row in labels for label in row], dtype=np.int64)
    n, longest = len(sequences), int(step.max()) + 1
    here = np.zeros((n, longest), dtype=bool)
    here[which, step] = True
    last = here.sum(axis=1) - 1
    emit, move = np.zeros((WEIGHTS + 1, n_labels)), np.zeros((n_labels, n_labels))
    seen_emit, seen_move = np.zeros_like(emit), np.zeros_like(move)
    gold_move = np.zeros_like(move)
    for row in labels:
        np.add.at(gold_move, ([0, *row], [*row, 0]), 1)
    for _ in range(steps):
        scores = np.zeros((n, longest, n_labels))
        scores[which, step] = emit[hashed].sum(axis=1)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = move[0] + scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _logsumexp(forward[:, t - 1, :, None] + move, 1) + scores[:, t]
        backward[np.arange(n), last] = move[:, 0]
        for t in range(longest - 2, -1, -1):
            ahead = _logsumexp(move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t < last)[:, None], ahead, backward[:, t])
        total = _logsumexp(forward[:, 0] + backward[:, 0], 1)
        single = np.exp(forward + backward - total[:, None, None])[which, step]
        pairs = np.exp(forward[:, :-1, :, None] + move + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        expected_move = pairs[here[:, 1:]].sum(axis=0)
        expected_move[0] += single[step == 0].sum(axis=0)
        expected_move[:, 0] += single[step == last[which]].sum(axis=0)
        single[np.arange(len(gold)), gold] -= 1.0
        slope = np.zeros_like(emit)
        np.add.at(slope, hashed, -single[:, None, :])
        slope[WEIGHTS] = 0.0
        for weights, seen, up in ((emit, seen_emit, slope), (move, seen_move, gold_move - expected_move)):
            up -= decay * weights
            seen += up**2
            weights += rate * up / np.sqrt(seen + 1e-8)
    return Crf(emit, move)
