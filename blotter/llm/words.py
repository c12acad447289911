"""Words of many texts as flat NumPy arrays, hashed without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; bounds the arrays that one step makes.
SLICE_BYTES = 2_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Runs of consecutive texts of about `limit` bytes in UTF-8; null becomes empty."""
    part: list[bytes] = []
    size = 0
    for value in column.cast(pa.binary()):
        part.append(value.as_py() or b"")
        size += len(part[-1]) + 1
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class Words:
    """The words of some texts, runs without ASCII white space, in order.

    `starts` and `ends` are byte positions in `data`, the texts joined by newlines;
    text i begins at byte `texts[i]` and owns the words from `edges[i]` to `edges[i + 1]`.
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
        before = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        letters = self.data[place + np.repeat(self.starts, lengths)].astype(np.uint64) + np.uint64(1)
        return mix(np.add.reduceat(letters * powers[place], before))


def split_words(texts: list[bytes]) -> Words:
    """Find the words of every text."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.r_[True, space].view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, first[:-1], starts, ends, np.searchsorted(starts, first))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` consecutive words, whatever text they are in."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:len(hashes) - size + 1 + i]
    return mix(total)
