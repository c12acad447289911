"""Passages that repeat across documents, word for word or nearly so.

Every document gives sparse seeds, hashes of five neighbouring words. A seed that several
documents share is matched with one of them, and so is each run of two or three shared seeds: a
common phrase may stand first elsewhere, but a longer run leads to a text that holds more of the
passage. So the work grows with the seeds and not with the pairs of documents that share them. The
matches of two documents are chained in the order of both texts, with costs for gaps, and the texts
around each chain are aligned to find what repeats. Short lines and phrases recur too: a match
that is alone counts only if some of the words further away agree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.stages import stored
from blotter.llm.words import byte_slices, mix, shingle_hashes, split_words
from blotter.sources.tables import read_table

SHINGLE_WORDS = 5
#: Of this many neighbouring seeds one is kept, the same one wherever the words recur.
WINDOW = 8
#: Words between equal seeds that follow each other.
SPARE_WORDS = 25
#: Most shared seeds in a row that are looked up together.
RUN_SEEDS = 3
#: Least words of a passage, and of a stretch that can be a part of one.
LEAST_WORDS = 50
STRETCH_WORDS = 12
#: Share of a passage's words that must recur in the same order.
SIMILARITY = 0.8
#: A stretch ends where so many more words differ than agree.
DROP = 6
#: Places of the words around a seed that are compared, from its first word on, and how many of them agree at least.
#: Wherever a seed lies in a passage of LEAST_WORDS words, four of these lie in it too; a short line holds one or two.
NEIGHBOURS = (-28, -21, -14, -7, 11, 18, 25, 32)
LEAST_NEIGHBOURS = 2
#: Cost of a word between two matches, in matched words.
GAP_COST = 0.1
#: Bytes of text that are aligned in one step; a longer pair is aligned alone.
ALIGNED_BYTES = 500_000
#: Bytes around a chain that are aligned too, since the first seed may lie inside the passage.
MARGIN = 600


def document_key() -> Column:
    """Identifies a document by its id and text, so that repeated rows are one and equal ids with other texts are not."""
    return F.xxhash64("doc_id", "text")


def seeds(docs: DataFrame) -> DataFrame:
    """Rows (hash, key, word, start, end, near): sparse shingles of each text with their first word's number and byte range.

    `near` has a byte of the hash of each word in NEIGHBOURS, 0 where the text ends before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in byte_slices(batch.column(1)):
                words = split_words(part)
                each, owner = words.hashes(), words.owner()
                hashes = shingle_hashes(each, SHINGLE_WORDS)
                at = np.zeros(0, np.int64)
                if len(hashes) >= WINDOW:
                    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
                    at = windows.argmin(axis=1) + np.arange(len(windows))  # in rising order, since the first least one is taken
                    at = at[np.r_[True, at[1:] != at[:-1]]]
                    at = at[owner[at] == owner[at + SHINGLE_WORDS - 1]]
                    # A text that says the same over and over gives the same seed each time: one in SPARE_WORDS words is enough.
                    first = np.r_[True, (hashes[at[1:]] != hashes[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])][:len(at)]
                    step = (at - at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]) // SPARE_WORDS
                    at = at[first | (np.diff(step, prepend=0) != 0)]
                text = owner[at]
                near = np.zeros((len(at), len(NEIGHBOURS)), np.uint8)
                for i, step in enumerate(NEIGHBOURS):
                    place = np.clip(at + step, 0, max(0, len(each) - 1))
                    near[:, i] = np.where((place == at + step) & (owner[place] == text), (each[place] >> np.uint64(56)) | np.uint64(1), 0)
                columns = [hashes[at].view(np.int64), keys[done + text], (at - words.edges[text]).astype(np.int32),
                           (words.starts[at] - words.texts[text]).astype(np.int32),
                           (words.ends[at + SHINGLE_WORDS - 1] - words.texts[text]).astype(np.int32), near.view(np.int64).ravel()]
                done += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "key", "word", "start", "end", "near"])

    return docs.select(document_key().alias("key"), "text").mapInArrow(run, "hash bigint, key bigint, word int, start int, end int, near bigint")


def _with_first_holder():
    """Read seeds (hash, key, word, start, end, near) in order, and return those that several documents hold, each beside the first holder.

    Adds `other`, `there`, `from` and `to`, the first holder's key and places, `many`, whether more
    than two places have the seed, and `alike`, whether neighbouring words agree. A task holds the seeds of one document at most.
    """

    def mark(rows: np.ndarray, begins: np.ndarray, shared: np.ndarray, many: np.ndarray) -> pa.RecordBatch:
        number = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(rows)))
        first = rows[begins[number]]
        kept = shared[number]
        return to_batch(rows[kept], first[kept], many[number[kept]])

    def to_batch(rows: np.ndarray, first: np.ndarray, many: np.ndarray) -> pa.RecordBatch:
        near, there = (np.ascontiguousarray(x[:, 5:]).view(np.uint8) for x in (rows, first))
        alike = ((near == there) & (near > 0)).sum(axis=1) >= LEAST_NEIGHBOURS
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, rows[:, :5].T), *map(pa.array, first[:, 1:5].T), pa.array(many), pa.array(alike)],
            names=["hash", "key", "word", "start", "end", "other", "there", "from", "to", "many", "alike"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 6), np.int64)
        known = None  # the first holder of a seed that is known to be common while its rows still come
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1).astype(np.int64)
            if known is not None:
                same = int(np.searchsorted(rows[:, 0], known[0], "right"))
                if same:
                    yield to_batch(rows[:same], np.repeat(known[None], same, 0), np.ones(same, bool))
                rows = rows[same:]
                if not len(rows):
                    continue
                known = None
            rows = np.concatenate([held, rows])
            rows = rows[np.r_[True, (np.diff(rows[:, :3], axis=0) != 0).any(axis=1)]]  # repeated rows of a table
            begins = np.flatnonzero(np.r_[True, np.diff(rows[:, 0]) != 0])
            ends = np.r_[begins[1:], len(rows)]
            shared, many = rows[begins, 1] != rows[ends - 1, 1], ends - begins > 2
            if shared[-1] and many[-1]:
                known, held = rows[begins[-1]], rows[:0]
            else:
                held, shared[-1] = rows[begins[-1]:], False
            yield mark(rows, begins, shared, many)
        if len(held):
            zero = np.zeros(1, np.int64)
            yield mark(held, zero, held[:1, 1] != held[-1:, 1], np.array([len(held) > 2]))

    return run


_SEED = "hash bigint, key bigint, word bigint, start bigint, end bigint, other bigint, there bigint, `from` bigint, `to` bigint, many boolean, alike boolean"


def with_first_holder(seeds: DataFrame) -> DataFrame:
    """The seeds that several documents hold, each beside the document with the smallest key that holds it too."""
    parts = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = seeds.select("hash", "key", "word", "start", "end", "near").repartition(parts, "hash").sortWithinPartitions("hash", "key", "word")
    return ordered.mapInArrow(_with_first_holder(), _SEED)


def common_runs(shared: DataFrame) -> DataFrame:
    """Two to RUN_SEEDS shared seeds in a row, hashed as one: rows like `seeds`.

    Only seeds that more than two places have begin or continue a run; a seed of two documents already leads from
    one to the other. Seeds that no other document holds are passed over, so a run also spans words that only this one has.
    """
    order = Window.partitionBy("key").orderBy("word")  # a window holds one document
    runs, following, many = [], [F.col("hash")], F.col("many")
    for i in range(1, RUN_SEEDS):
        following.append(F.lead("hash", i).over(order))
        many = many & F.lead("many", i).over(order)
        runs.append(F.struct(F.when(many, F.xxhash64(*following)).alias("hash"), F.lead("end", i).over(order).alias("end")))
    return shared.select("key", "word", "start", F.array(*runs).alias("runs")).select(
        "key", "word", "start", F.explode("runs").alias("of")).select("of.hash", "key", "word", "start", "of.end", F.lit(0).alias("near")).where("hash is not null")


def chain_matches(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that rise in both texts, best first; each match is in one chain at most.

    `here` and `there` are word positions, `here` in rising order. A Fenwick tree over `there`
    holds the best score of any chain that ends up to a place, so that each match finds its
    predecessor in logarithmic time. Scores count new words less GAP_COST for each word passed.
    """
    places = np.unique(there)
    rank = (np.searchsorted(places, there) + 1).tolist()
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(places) + 1)
    score, before = [0.0] * len(here), [-1] * len(here)
    cost = (GAP_COST * (here + there)).tolist()
    new = np.minimum(SHINGLE_WORDS, np.diff(here, prepend=here[:1] - SHINGLE_WORDS)).tolist()
    for i, (r, c) in enumerate(zip(rank, cost)):
        best, j = (-1e18, -1), r - 1
        while j > 0:
            if tree[j] > best:
                best = tree[j]
            j -= j & -j
        gain = best[0] - c
        score[i], before[i] = (new[i] + gain, best[1]) if gain > 0 else (float(SHINGLE_WORDS), -1)
        entry, j = (score[i] + c, i), r
        while j < len(tree):
            if entry > tree[j]:
                tree[j] = entry
            j += j & -j
    chains, used = [], set()
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def near_chains(chains: list[list[int]]) -> list[list[int]]:
    """Join chains (start, end, from, to, weight) that follow each other within MARGIN in both texts, and drop those inside others.

    The weight of a chain is 0 for a single match whose neighbouring words differ. Without weight a chain is dropped.
    """
    joined: list[list[int]] = []
    for start, end, low, high, weight in sorted(chains):
        for last in joined[:-9:-1]:
            if end <= last[1] and last[2] <= low and high <= last[3]:
                break
            if 0 <= start - last[1] <= MARGIN and 0 <= low - last[3] <= MARGIN:
                last[1], last[3], last[4] = end, high, last[4] + weight + 1
                break
        else:
            joined.append([start, end, low, high, weight])
    return [x[:4] for x in joined if x[4]]


def join_diagonals(m: np.ndarray) -> np.ndarray:
    """Join matches (key, other, word, start, end, there, from, to, alike) that go on at the same distance in both texts, and sort them."""
    shift = m[:, 5] - m[:, 2]
    order = np.lexsort((m[:, 2], shift, m[:, 1], m[:, 0]))
    m, shift = m[order], shift[order]
    first = np.flatnonzero(np.r_[True, (np.diff(m[:, :2], axis=0) != 0).any(axis=1) | (np.diff(shift) != 0) | (np.diff(m[:, 2]) > SPARE_WORDS)])
    several = m[np.r_[first[1:], len(m)] - 1, 2] > m[first, 2]
    joined = m[first]
    joined[:, 4], joined[:, 7], joined[:, 8] = (np.maximum.reduceat(m[:, c], first) for c in (4, 7, 8))
    joined[several, 8] = 1
    return joined[np.lexsort((joined[:, 5], joined[:, 2], joined[:, 1], joined[:, 0]))]


def chains_of(m: np.ndarray) -> np.ndarray:
    """Chains (key, other, start, end, from, to) of all matches, as in `join_diagonals`, of some documents."""
    m = join_diagonals(m)
    edges = np.flatnonzero(np.r_[True, (np.diff(m[:, :2], axis=0) != 0).any(axis=1), True])
    alone = np.diff(edges) == 1
    singles = m[edges[:-1][alone]]
    rows = []
    for low, high in zip(edges[:-1][~alone].tolist(), edges[1:][~alone].tolist()):
        part = m[low:high]
        ranges = [[int(part[c[0], 3]), int(part[c, 4].max()), int(part[c[0], 6]), int(part[c, 7].max()), int(len(c) > 1 or part[c[0], 8])]
                  for c in chain_matches(part[:, 2], part[:, 5])]
        rows += [(int(part[0, 0]), int(part[0, 1]), *x) for x in near_chains(ranges)]
    return np.concatenate([singles[singles[:, 8] > 0][:, [0, 1, 3, 4, 6, 7]], np.array(rows, np.int64).reshape(-1, 6)])


def find_chains(matches: DataFrame) -> DataFrame:
    """Chains between each document and others: byte ranges (start, end) in `key` and (from, to) in `other`. A single match is one too if its neighbouring words agree.

    `chain` numbers the chains of a document. A task reads its documents in order and holds the matches of one, or of one batch of rows.
    """
    names = ["key", "other", "word", "start", "end", "there", "from", "to", "alike"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        done = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                if not len(batch):
                    continue
                rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1).astype(np.int64)
                last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
                if not last and held and held[-1][-1, 0] == rows[0, 0]:
                    held.append(rows)
                    continue
                ready, held = [*held, rows[:last]], [rows[last:]]
            else:
                ready = held
            if sum(map(len, ready)):
                found = chains_of(np.concatenate(ready))
                columns = [found[:, 0], np.arange(done, done + len(found)), *found[:, 1:].T]
                done += len(found)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "chain", "other", "start", "end", "from", "to"])

    parts = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return matches.select(*names).repartition(parts, "key").sortWithinPartitions("key").mapInArrow(
        run, "key bigint, chain bigint, other bigint, start bigint, end bigint, `from` bigint, `to` bigint")


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common from their beginnings on, without a gap."""
    size = min(len(a), len(b))
    return int(np.argmin(np.append(a[:size] == b[:size], False)))


def similar_words(a: np.ndarray, b: np.ndarray, spare: float) -> tuple[int, int, int]:
    """How far two texts go on alike from their beginnings, past edits: words of each, and how many of these are equal.

    Equal words count for going on and others against it, until DROP more speak against it than at the best place.
    `spare` is by how many words the text before is more alike than SIMILARITY asks, which the whole may not fall below.
    """
    a, b = a.tolist(), b.tolist()
    i = j = same = score = most = 0
    best = 0, 0, 0
    while i < len(a) and j < len(b) and score > most - DROP:
        if a[i] == b[j]:
            i, j, same, score = i + 1, j + 1, same + 1, score + 1
            if score > most:
                most = score
                if same + spare >= SIMILARITY * i:
                    best = i, j, same
            continue
        score -= 1
        # A replaced, an added or a dropped word, whichever is followed by two equal ones.
        steps = [(x, y) for x, y in ((1, 1), (1, 0), (0, 1)) if len(a) > i + x + 1 and len(b) > j + y + 1
                 and a[i + x] == b[j + y] and a[i + x + 1] == b[j + y + 1]]
        x, y = steps[0] if steps else (1, 1)
        i, j = i + x, j + y
    return best


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes that also differ by how often the same one came before, so that none occurs twice."""
    order = np.argsort(hashes, kind="stable")
    place = np.arange(len(hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(hashes)]
    earlier = np.empty(len(hashes), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return hashes + earlier * np.uint64(0x9E3779B97F4A7C15)


def rising_row(places: list[int]) -> list[int]:
    """The numbers of the longest row of places that rise."""
    ends: list[int] = []
    tails: list[int] = []
    before = []
    for k, place in enumerate(places):
        at = bisect_left(ends, place)
        before.append(tails[at - 1] if at else -1)
        ends[at:at + 1], tails[at:at + 1] = [place], [k]
    row, k = [], tails[-1] if tails else -1
    while k >= 0:
        row.append(k)
        k = before[k]
    return row[::-1]


def align(texts: list[bytes], others: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """What of each text recurs in its other text in the same order: (first byte, last byte, words) of each stretch.

    The first, second and later occurrences of a shingle are matched with those in the other text,
    and the longest rising row of matches is the alignment. Stretches join as long as SIMILARITY of their words recur, those between them included.
    At both ends they go on for as long as the words are equal, also where these repeat in one text, and then past edits.
    """
    count = len(texts)
    words = split_words([*texts, *others])
    hashes, owner = words.hashes(), words.owner()
    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
    at = np.flatnonzero(owner[:len(shingles)] == owner[len(owner) - len(shingles):])
    keys = mix(shingles[at] + (owner[at] % max(1, count)).astype(np.uint64))  # only the two texts of a pair share keys
    own = int(np.searchsorted(at, words.edges[count]))
    _, here, there = np.intersect1d(numbered(keys[:own]), numbered(keys[own:]), assume_unique=True, return_indices=True)
    order = np.argsort(here)
    here, there = at[here[order]], at[own + there[order]]
    pair = owner[here]
    falls = np.unique(pair[1:][(np.diff(there) < 0) & (np.diff(pair) == 0)])
    if len(falls):
        kept = np.ones(len(here), bool)
        for low, high in zip(np.searchsorted(pair, falls), np.searchsorted(pair, falls, "right")):
            kept[low:high] = False
            kept[low + np.array(rising_row(there[low:high].tolist()))] = True
        here, there, pair = here[kept], there[kept], pair[kept]
    # Matches that go on at the same distance in both texts are one part.
    new = np.r_[True, (np.diff(pair) != 0) | (np.diff(there - here) != 0) | (np.diff(here) > SHINGLE_WORDS)][:len(here)]
    firsts = np.flatnonzero(new)
    parts = list(zip(firsts.tolist(), [*firsts[1:].tolist(), len(here)]))
    of = np.searchsorted(pair[firsts], np.arange(count + 1)).tolist()
    edges = words.edges.tolist()
    result = []
    for i in range(count):
        mine, theirs = edges[i], edges[count + i]
        joined = _join_parts(hashes[mine:edges[i + 1]], hashes[theirs:edges[count + i + 1]],
                             [(here[a:b] - mine, int(there[a]) - int(here[a]) + mine - theirs) for a, b in parts[of[i]:of[i + 1]]])
        begin = int(words.texts[i])
        result.append([(int(words.starts[mine + a]) - begin, int(words.ends[mine + b - 1]) - begin, b - a) for a, b in joined])
    return result


def _join_parts(hashes: np.ndarray, theirs: np.ndarray, parts: list[tuple[np.ndarray, int]]) -> list[tuple[int, int]]:
    """Stretches (first word, end) from the parts of an alignment: the words where shingles match, and how much later these stand in the other text."""
    found: list[list[int]] = []  # first word, end, words that recur, and the first word and end in the other text
    for here, shift in parts:
        if found and here[0] < found[-1][1]:
            here = here[np.searchsorted(here, found[-1][1]):]
        if len(here):
            first, end = int(here[0]), int(here[-1]) + SHINGLE_WORDS
            found.append([first, end, end - first, first + shift, end + shift])
    joined: list[list[int]] = []
    for part in found:
        while joined:
            last = joined[-1]
            between = theirs[last[4]:part[3]].tolist()
            known = set(between)
            same = min(sum(word in known for word in hashes[last[1]:part[0]].tolist()), len(between))
            if last[2] + same + part[2] < SIMILARITY * (part[1] - last[0]):
                break
            part = [last[0], part[1], last[2] + same + part[2], last[3], part[4]]
            joined.pop()
        joined.append(part)
    done = 0, 0
    for part, following in zip(joined, [*joined[1:], [len(hashes), 0, 0, len(theirs), 0]]):
        more = equal_words(hashes[done[0]:part[0]][::-1], theirs[done[1]:part[3]][::-1])
        part[0], part[2], part[3] = part[0] - more, part[2] + more, part[3] - more
        more = equal_words(hashes[part[1]:following[0]], theirs[part[4]:following[3]])
        part[1], part[2], part[4] = part[1] + more, part[2] + more, part[4] + more
        mine, other_words, same = similar_words(
            hashes[done[0]:part[0]][::-1], theirs[done[1]:part[3]][::-1], part[2] - SIMILARITY * (part[1] - part[0]))
        part[0], part[2], part[3] = part[0] - mine, part[2] + same, part[3] - other_words
        mine, other_words, same = similar_words(
            hashes[part[1]:following[0]], theirs[part[4]:following[3]], part[2] - SIMILARITY * (part[1] - part[0]))
        done = part[1], part[4] = part[1] + mine, part[4] + other_words
    return [(x[0], x[1]) for x in joined]


def align_slices(texts: list[bytes], others: list[bytes]) -> Iterator[list[tuple[int, int, int]]]:
    """`align` for any number of pairs, about ALIGNED_BYTES at a time. Equal texts recur as they are."""
    waiting: list[int] = []
    size, done = 0, 0
    for i in range(len(texts) + 1):
        if i < len(texts) and texts[i] != others[i]:
            waiting.append(i)
            size += len(texts[i]) + len(others[i])
        if i == len(texts) or size >= ALIGNED_BYTES:
            found = dict(zip(waiting, align([texts[j] for j in waiting], [others[j] for j in waiting]))) if waiting else {}
            for j in range(done, min(i + 1, len(texts))):
                text = texts[j]
                whole = [(len(text) - len(text.lstrip()), len(text.rstrip()), len(text.split()))] if text.strip() else []
                yield found[j] if j in found else whole
            waiting, size, done = [], 0, i + 1


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least LEAST_WORDS words in `docs` (doc_id, text) that another document holds too.

    Returns one row per passage and document, but for the one document that its words were matched
    with: `doc_id`, `other_id` (that document), `start` and `end` (bytes of the UTF-8 text), `words`
    and `key` (see `document_key`). So without these passages one copy of each is left. Null and
    short texts hold none; repeated rows are one document; other columns are ignored.
    """
    shared = stored(with_first_holder(seeds(docs)), "shared")
    longer = with_first_holder(common_runs(shared)).withColumn("alike", F.lit(True))
    matches = shared.union(longer).where("key <> other").drop("hash", "many")
    chains = stored(find_chains(matches), "chains")
    sides = F.array(
        F.struct(F.col("key").alias("of"), F.lit(True).alias("own"), F.greatest(F.col("start") - MARGIN, F.lit(0)).alias("low"), F.col("end").alias("high")),
        F.struct(F.col("other").alias("of"), F.lit(False).alias("own"), F.greatest(F.col("from") - MARGIN, F.lit(0)).alias("low"), F.col("to").alias("high")))
    asked = chains.select("key", "chain", F.explode(sides).alias("side")).select("key", "chain", "side.*")
    texts = docs.where("text is not null").select(document_key().alias("of"), "doc_id", F.encode("text", "UTF-8").alias("data"))
    cut = F.substring(F.col("data"), (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low") + MARGIN).cast("int"))
    slices = asked.join(texts, "of").select("key", "chain", "own", "low", "doc_id", cut.alias("data"))
    own, theirs = F.when(F.col("own"), F.struct("low", "doc_id", "data")), F.when(~F.col("own"), F.struct("doc_id", "data"))
    pairs = slices.groupBy("key", "chain").agg(F.max(own).alias("a"), F.max(theirs).alias("b")).select(
        "key", F.col("a.low").alias("low"), F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("other_id"), "a.data", F.col("b.data").alias("other"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"key bigint, doc_id {kind}, other_id {kind}, start bigint, end bigint, words bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows, texts, others = (batch.column(c).to_pylist() for c in ("low", "data", "other"))
            rows = [(i, lows[i] + a, lows[i] + b, n) for i, found in enumerate(align_slices(texts, others)) for a, b, n in found if n >= STRETCH_WORDS]
            at, start, end, words = np.array(rows, np.int64).reshape(-1, 4).T
            took = batch.select(["key", "doc_id", "other_id"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*took.columns, pa.array(start), pa.array(end), pa.array(words)],
                                             names=["key", "doc_id", "other_id", "start", "end", "words"])

    stretches = pairs.mapInArrow(run, schema).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    return stretches.sortWithinPartitions("key", "start", "end", "words", "other_id").mapInArrow(_join_stretches, schema)


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's stretches that touch, whichever document they recur in, and keep those of LEAST_WORDS words.

    The stretches of a document come one after another, by their starts, so a task holds only the last one.
    """
    last: list | None = None
    for batch in batches:
        kept = []
        for key, doc_id, other_id, start, end, words in zip(*(c.to_pylist() for c in batch.columns)):
            if last and last[0] == key and start <= last[4] + 1:
                if end > last[4]:
                    shared = (last[4] - start) / (end - start)
                    last[5] += round(words * (1 - max(0.0, shared)))
                    last[4] = end
                continue
            if last and last[5] >= LEAST_WORDS:
                kept.append(last)
            last = [key, doc_id, other_id, start, end, words]
        schema = batch.schema
        yield _as_batch(kept, schema)
    if last and last[5] >= LEAST_WORDS:
        yield _as_batch([last], schema)


def _as_batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut `passages` out of the texts of `docs`; all rows and columns stay.

    A passage leaves a space, or a line end if it held one at its end. A text that repeats as a whole becomes empty.
    """
    names = docs.columns
    cuts = passages.groupBy("key").agg(F.array_sort(F.collect_list(F.array("start", "end"))).alias("_cuts"))
    joined = docs.withColumn("_key", document_key()).join(cuts.withColumnRenamed("key", "_key"), "_key", "left").select(
        *[F.col(f"`{c}`") for c in names], "_cuts")
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, cuts in enumerate(batch.column(len(names)).to_pylist()):
                if cuts:
                    data, done, parts = texts[i].encode(), 0, []
                    for start, end in cuts:
                        parts.append(data[done:start].rstrip(b" "))
                        done = end
                    texts[i] = b" ".join([*parts, data[done:].lstrip(b" ")]).decode("utf-8", "replace").strip()
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]], names=names)

    return joined.mapInArrow(run, docs.schema)


def passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that repeat across them."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("key")
