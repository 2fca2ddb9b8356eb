"""Tokenizing by distinct words.

Text is cut before spaces, where no token of the supported tokenizers can span the
cut. Each distinct piece is encoded once and its ids are then laid end to end for
every text, so the cost follows the vocabulary rather than the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces that a task remembers; beyond it starts over, which costs time only.
REMEMBERED = 800_000


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for; ``new`` lists the latest."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number


class PieceEncoder:
    """Encodes texts that ``cut`` takes apart with ``encode``, a function from pieces to
    (number of ids of each piece, all ids end to end)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], cut: Callable[[str], list[str]], dtype):
        self.encode, self.cut, self.dtype = encode, cut, dtype
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def _learn(self) -> None:
        sizes, ids = self.encode(self.number.new)
        self.number.new = []
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])

    def __call__(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, each text closed by ``end_id``, and the offsets of the texts."""
        if len(self.number) > REMEMBERED:
            self._forget()
        cut = [self.cut(t) if t else [] for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        pieces = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum())
        if self.number.new:
            self._learn()
        sizes, starts = self.sizes[pieces], self.starts[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        per_text = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
        flat = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = np.concatenate([[0], np.cumsum(per_text)])
        if end_id is not None:
            flat = np.insert(flat, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return flat, offsets


def slices(texts: pa.Array, size: int = 4 << 20):
    """Cut a column into runs of rows of about ``size`` bytes of text: (first row, texts)."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, texts[a:b].to_pylist()
