"""Hashes of all words of a batch of texts, computed on flat byte arrays.

Words are maximal runs of bytes outside a set of ASCII separators, with A-Z
lower-cased first. Text is never copied into Python strings: a word's hash is a
sum of per-byte values times powers of an odd base, taken over all words of a
block at once. Memory stays near the size of the text, as long texts are worked
through in blocks cut between words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([*range(9, 14), 32])
#: All of ASCII but digits and letters.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    return x[np.diff(x, prepend=x[:1] + x.dtype.type(1)) != 0]


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and the offset of each text; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "") if texts.null_count else texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Hashes the words of texts; equal words have equal hashes in every process."""

    def __init__(self, separators: bytes, fold_case: bool = True):
        value = mix(np.arange(1, 257, dtype=np.uint64))
        upper = np.arange(ord("A"), ord("Z") + 1)
        if fold_case:
            value[upper] = value[upper + 32]
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.is_word[upper] = True
        value[~self.is_word] = 0
        self.value = value
        self._powers(BLOCK + 4096)

    def _powers(self, n: int) -> None:
        self.power = np.multiply.accumulate(np.full(n, _BASE))
        self.inverse = np.multiply.accumulate(np.full(n, _BASE_INVERSE))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
        data, offsets = flat_text(texts)
        hashes, starts, a = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while a < len(data):
            b = self._cut(data, a + BLOCK)
            inside = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
            h, s = self._block(data[a:b], inside)
            hashes.append(h)
            starts.append(s + a)
            a = b
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _cut(self, data: np.ndarray, at: int) -> int:
        """The first place from ``at`` on where no word is cut in two."""
        while at < len(data):
            free = np.flatnonzero(~self.is_word[data[at : at + 4096]])
            if len(free):
                return at + int(free[0])
            at += 4096
        return len(data)

    def _block(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.power):
            self._powers(len(data))
        word = self.is_word[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[text_starts] = word[text_starts]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        # Separators have the value 0, so a word's sum may run on to the next word.
        sums = np.add.reduceat(self.value[data] * self.power[: len(data)], starts)
        return mix(sums * self.inverse[starts]), starts


def word_windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a text, and each text's first one.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    n = np.diff(offsets)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    if not len(hashes):
        return np.zeros(0, np.uint64), out_offsets
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    rolled = np.zeros(len(at), np.uint64)
    for j in range(size):
        there = at + j < ends
        word = hashes[np.minimum(at + j, len(hashes) - 1)]
        rolled = np.where(there, mix(rolled * _BASE + word), rolled)
    return rolled, out_offsets
