"""Words and word windows of a batch of texts as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters. All functions work on
the UTF-8 bytes of a slice of texts at once, so that the cost per word is a few array operations.
Words and windows are compared by 64-bit hashes of their whole content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 3 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUE = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = np.concatenate([_BYTE_VALUE[:65], _BYTE_VALUE[97:123], _BYTE_VALUE[91:]])


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``, ``text`` is the index of the text that
    holds the word, ``first`` the index of each text's first word (and the word count at the end),
    ``offsets`` the byte position of each text (and the byte count at the end).
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False, trim: np.ndarray | int = 0) -> np.ndarray:
        """A hash of each word; with ``fold_case`` the letters A-Z count as a-z.

        ``trim`` bytes at the end of a word are left out.
        """
        values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data]
        return span_hashes(values, self.start, self.end - trim)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into slices of bounded size, each with the index of its first text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        if end > begin:
            yield begin, texts.slice(begin, end - begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text."""
    data, offsets = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        values = np.full(size, base, np.uint64)
        values[0] = 1
        return np.multiply.accumulate(values)

    return powers(_BASE), powers(_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the run of ``values`` between each start and end, wherever the run stands."""
    up, down = _powers(1 << max(12, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive words of one text.

    Returns the index of each window's first word and its hash.
    """
    start = np.arange(max(0, len(hashes) - size + 1))
    start = start[words.text[start] == words.text[start + size - 1]]
    return start, span_hashes(hashes, start, start + size)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mark the words that stand in a window of ``size`` words beginning at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:total] > 0
