"""Token ids of text units, computed once per distinct unit and gathered for whole texts.

Natural text repeats its words, so a tokenizer's work on a partition shrinks
to its distinct space-delimited units. A task keeps the ids of the units it has
met in one flat array and builds a text's ids by gathering slices of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

#: Distinct units a task remembers before it starts afresh; bounds a Python worker's memory.
MAX_UNITS = 600_000
#: Characters encoded together; bounds the arrays that one step makes.
SLICE_CHARS = 4_000_000


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `flat[s : s + n]` for every pair of `starts` and `lengths`."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[shift + np.arange(ends[-1])]


class _Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class UnitStore:
    """Ids of distinct units, filled by `encode(units) -> (flat ids, ids per unit)`."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.numbers = _Numbered()
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def look_up(self, units: list[str]) -> np.ndarray:
        """Numbers of `units`; call `fill` before asking for their ids."""
        return np.fromiter(map(self.numbers.__getitem__, units), np.int64, len(units))

    def fill(self) -> None:
        """Encode the units met since the last call."""
        known = len(self.starts)
        if known == len(self.numbers):
            return
        fresh = list(self.numbers)[known:]
        flat, lengths = self.encode(fresh)
        starts = len(self.flat) + np.cumsum(lengths) - lengths
        self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """Token ids of the units with these numbers, one after the other."""
        return gather(self.flat, self.starts[numbers], self.lengths[numbers])


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of consecutive texts of about `limit` characters; null becomes empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1]) + 1
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part
