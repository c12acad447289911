"""Runs of words that repeat periodically, such as a line or a list said over and over.

In a run that says its period three times every word occurs three times. So a word that is rarer than
that within a stretch of text belongs to no run there and splits the stretch, which makes other words
rare in the parts. What is left when nothing splits any more is scanned lag by lag: a run of period q
has equal words q apart for two periods at least, so only every 2q-th word needs a look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.words import byte_slices, mix, split_words

#: Least words of a run, and how often it says its period at least.
LEAST_WORDS = 24
TIMES = 3
#: Pairs of words compared in one step; bounds the arrays that one step makes.
STEP = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def segments(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of texts (word hashes, with text i from `edges[i]` to `edges[i + 1]`) in which every word is frequent enough: starts, ends."""
    names = np.unique(words, return_inverse=True)[1]
    starts, ends = edges[:-1], edges[1:]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        long = ends - starts >= LEAST_WORDS
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts
        of = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
        _, place, times = np.unique(of * (names.max() + 1) + names[at], return_inverse=True, return_counts=True)
        rare = times[place] < TIMES
        split = np.bincount(of[rare], minlength=len(starts)) > 0
        done.append((starts[~split], ends[~split]))
        inside = ~rare & split[of]
        at, of = at[inside], of[inside]
        new = np.r_[True, (np.diff(at) != 1) | (np.diff(of) != 0)][:len(at)]
        starts, ends = at[new], at[np.r_[new[1:], True][:len(at)]] + 1
    starts, ends = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*done)) if done else (edges[:0], edges[:0])
    order = np.argsort(starts)
    return starts[order], ends[order]


def _alike(total: np.ndarray, up: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from places `a` and `b` on are equal, up to `most`, going forwards (step 1) or backwards (-1)."""
    same = np.zeros(len(a), np.int64)
    size = 1 << int(most.max(initial=0)).bit_length()
    while size:
        longer = same + size
        may = np.flatnonzero(longer <= most)
        low = np.minimum(a[may], a[may] + step * longer[may])
        other = low + b[may] - a[may]
        n = longer[may]
        # The hash of a stretch grows with its place, which the powers make up for.
        equal = (total[low + n] - total[low]) * up[other - low] == total[other + n] - total[other]
        same[may[equal]] += size
        size >>= 1
    return same


def lag_scan(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) in the stretches from `starts` to `ends`, sorted by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    for start, end in zip(starts.tolist(), ends.tolist()):
        part = words[start:end]
        up = np.cumprod(np.r_[np.uint64(1), np.full(len(part), _BASE, np.uint64)])
        total = np.r_[np.uint64(0), np.cumsum(mix(part) * up[:-1])]
        lag, most = 1, len(part) // TIMES
        while lag <= most:
            # As many lags as fit into one step, each with a look at every second multiple of it.
            last = min(most, lag + max(0, STEP * 2 * lag // len(part)))
            lags = np.arange(lag, last + 1)
            looks = (len(part) - lags - 1) // (2 * lags) + 1
            lag = last + 1
            period = np.repeat(lags, looks)
            at = (np.arange(len(period)) - np.repeat(np.cumsum(looks) - looks, looks)) * 2 * period
            equal = part[at] == part[at + period]
            at, period = at[equal], period[equal]
            # Chance matches end within a few words.
            for step in (1, 2):
                near = (part[np.minimum(at + step, len(part) - period - 1)] == part[np.minimum(at + step, len(part) - period - 1) + period])
                back = part[np.maximum(at - step, 0)] == part[np.maximum(at - step, 0) + period]
                at, period = at[near | back], period[near | back]
            after = _alike(total, up, at, at + period, len(part) - at - period, 1)
            before = _alike(total, up, at, at + period, at, -1)
            length = before + after + period
            long = length >= np.maximum(LEAST_WORDS, TIMES * period)
            found.append(np.stack([start + at - before, length, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also has the multiples of its period; the smallest comes first.
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in `docs` (doc_id, text), and each text without their repetitions.

    Words are runs without ASCII white space. A run has LEAST_WORDS words and TIMES periods at least,
    its period is the smallest that fits, and no neighbouring word continues it. Returns one row per
    row: `doc_id`, `n_words`, `runs` (start, length and period of each in words, by start and period) and
    `collapsed`, the words joined by spaces but for those that a run says again after its first period.
    Null and empty texts have no runs and an empty `collapsed`; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column(1)):
                words = split_words(part)
                hashes, edges = words.hashes(), words.edges
                runs = lag_scan(hashes, *segments(hashes, edges))
                first, stop = runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]
                covered = np.cumsum(np.bincount(first, minlength=len(hashes) + 1) - np.bincount(stop, minlength=len(hashes) + 1))[:len(hashes)] > 0
                cuts = np.searchsorted(runs[:, 0], edges)
                owner = np.searchsorted(edges, runs[:, 0], "right") - 1
                values = pa.StructArray.from_arrays([pa.array(runs[:, 0] - edges[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(run_type))
                kept = np.flatnonzero(~covered)
                ends = np.searchsorted(kept, edges)
                # Kept words and a space after each, taken byte by byte from the texts.
                sizes = words.ends[kept] - words.starts[kept] + 1
                offsets = np.r_[0, np.cumsum(sizes)]
                data = words.data[np.repeat(words.starts[kept] - offsets[:-1], sizes) + np.arange(offsets[-1])]
                data[offsets[1:] - 1] = 32
                texts = [data[offsets[a]:max(offsets[a], offsets[b] - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
                done += len(part)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
