"""Pack tokenized documents into fixed-length sequences by bin completion.

Only the number of pieces of each length matters for packing, and there are no more lengths
than tokens in a sequence. So the search runs on that small histogram, whatever the size of
the corpus, and yields fillings with the number of times each is used. Spark then ranks the
pieces of each length and gives every piece the place of its rank.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.bpe import MergeTable
from blotter.llm.stages import stored
from blotter.llm.units import MAX_UNITS, UnitStore, text_slices
from blotter.sources.tables import read_table

#: Groups that the pieces of one length are ranked in, so that a very common length is shared among tasks.
RANK_GROUPS = 1024

Filling = tuple[int, ...]


def _covers(a: Filling, b: Filling) -> bool:
    """Whether each item of `b` fits in the place of an item of `a` (both in falling order)."""
    return len(b) <= len(a) and all(x >= y for x, y in zip(a, b))


def undominated_fillings(counts: np.ndarray, gap: int, width: int, steps: int) -> list[Filling]:
    """Up to `width` fillings of `gap` with the items in `counts`, least waste first.

    Larger items come first, so the first filling found is the best-fit one. The search of one
    gap ends after `steps` trials or at a filling without waste; a filling whose items all fit
    in another's places is left out.
    """
    lengths = np.flatnonzero(counts[: gap + 1])[::-1].tolist()
    found: list[tuple[int, Filling]] = []
    left = steps

    def extend(at: int, room: int, taken: Filling) -> bool:
        nonlocal left
        if room and room <= (lengths[0] if lengths else 0) and counts[room] > taken.count(room) \
                and (not taken or room <= taken[-1]):
            found.append((0, (*taken, room)))
            return True
        grew = False
        for i in range(at, len(lengths)):
            size = lengths[i]
            most = min(room // size, int(counts[size]))
            grew = grew or most > 0
            for times in range(most, 0, -1):
                left -= 1
                if extend(i + 1, room - times * size, (*taken, *[size] * times)) or left <= 0:
                    return bool(found and found[-1][0] == 0)
        if not grew:
            found.append((room, taken))
        return room == 0

    extend(0, gap, ())
    chosen: list[Filling] = []
    for _, filling in sorted(found, key=lambda x: (x[0], len(x[1]))):
        if not any(_covers(other, filling) for other in chosen):
            chosen.append(filling)
            if len(chosen) == width:
                break
    return chosen or [()]


def complete_bins(counts: np.ndarray, capacity: int, width: int = 3, steps: int = 400,
                  nodes: int = 2_000) -> list[tuple[Filling, int]]:
    """Bin completion: sequences of `capacity` for `counts[length]` items, as (lengths, times used).

    Branch and bound on the sequence that holds the largest item left: each undominated filling
    around it is a branch, used as often as the items last. The first, best-fit descent gives an
    incumbent; a branch ends when its waste alone rules out fewer sequences. The search stops at
    the lower bound (all tokens over `capacity`) or after `nodes` branches beyond the first
    descent, and returns the best solution found. `width` and `steps` bound the fillings listed
    for a gap. All items are always placed.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound = -(-total // capacity)
    best: list[tuple[Filling, int]] | None = None
    best_used = np.inf
    # A branch: items left, sequences used, waste so far, and its fillings as a chain to the root.
    stack: list[tuple] = [(counts.astype(np.int64), 0, 0, None)]
    tried = 0
    while stack and (best is None or (best_used > bound and tried < nodes)):
        left, used, waste, path = stack.pop()
        tried += best is not None
        if waste > (best_used - 1) * capacity - total:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            best, best_used = [], used
            while path:
                best.append(path[0])
                path = path[1]
            continue
        largest = int(present[-1])
        rest = left.copy()
        rest[largest] -= 1
        branches = []
        for filling in undominated_fillings(rest, capacity - largest, width, steps):
            items = (largest, *filling)
            times = min(int(left[x]) // items.count(x) for x in set(items))
            after = left.copy()
            for x in items:
                after[x] -= times
            branches.append((after, used + times, waste + times * (capacity - sum(items)), ((items, times), path)))
        stack += reversed(branches)
    return best or []


class WordTokens:
    """The ids that the `tokenizers` library gives, for a vocabulary that lower-cases text and cuts it by WORDS.

    Each distinct word is merged once: a text splits at spaces, a new unit between spaces splits
    into words. A unit that normalisation could change beyond its letters' case, that may hold a
    special token, or that has a character new to Python's own Unicode tables goes to the library whole.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            self.merges = MergeTable(json.load(file)["model"])
        self.words = UnitStore(lambda words: self.merges.merge_words([w.encode("utf-8", "replace") for w in words]))
        self.units = UnitStore(self._encode_units)

    @staticmethod
    def _plain(unit: str) -> bool:
        return "<|" not in unit and (
            unit.isascii() or unit.isprintable() and is_normalized("NFC", unit) and not ("\u0130" in unit or "\u03a3" in unit))

    def _encode_whole(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter(map(self._plain, units), bool, len(units))
        words = list(map(self.WORDS.findall, (u.lower() if p else "" for u, p in zip(units, plain))))
        numbers = self.words.look_up(list(chain.from_iterable(words)))
        self.words.fill()
        ends = np.r_[0, np.cumsum(self.words.lengths[numbers])]
        edges = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        flat, lengths = self.words.ids(numbers), np.diff(ends[edges])
        if not plain.all():
            at = np.flatnonzero(~plain)
            whole, sizes = self._encode_whole([units[i] for i in at])
            flat = np.insert(flat, np.repeat(ends[edges[at]], sizes), whole)
            lengths[at] = sizes
        return flat, lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without added special tokens."""
        for store in (self.units, self.words):
            if len(store.numbers) > MAX_UNITS:
                store.clear()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        edges, units = split.offsets.to_numpy(), split.values.dictionary_encode()
        numbers = self.units.look_up(units.dictionary.to_pylist())[units.indices.to_numpy()]
        self.units.fill()
        return [self.units.ids(numbers[a:b]) for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def load_words(path: str) -> WordTokens:
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The pieces of every document: id, piece, start, length and the CRC-32 of its token ids.

    A document's tokens end with `end_id`; one longer than `capacity` is cut into full pieces and a last one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1).to_pylist()):
                rows = []
                for at, ids in enumerate(load_words(vocabulary).encode(texts), done):
                    ids = np.append(ids, end_id).astype("<u4")
                    rows += [(at, i // capacity, i, len(part := ids[i:i + capacity]), zlib.crc32(part.tobytes()))
                             for i in range(0, len(ids), capacity)]
                done += len(texts)
                at, piece, start, length, crc = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()),
                                                  pa.array(start), pa.array(length), pa.array(crc)], names=names)

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def place_pieces(pieces: DataFrame, capacity: int, nodes: int = 2_000) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces with a column `length` of at most `capacity`."""
    key = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(RANK_GROUPS)))
    sizes = salted.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = sizes.select("length", "part", (
        F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size")).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, size in sizes.groupBy("length").agg(F.sum("size")).collect():  # at most `capacity` rows
        counts[length] = size

    runs, used, placed = [], 0, np.zeros(capacity + 1, np.int64)
    for items, times in complete_bins(counts, capacity, nodes=nodes):
        offset = 0
        for length in items:
            runs.append((length, placed[length], used, offset))
            placed[length] += times
            offset += length
        used += times
    # Runs of places for equal lengths, in the order of length and of the first rank that they take.
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = runs[:, 0] << 44 | runs[:, 1]
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(len(names)).to_numpy()
            length = batch.column(names.index("length")).to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])],
                names=[*names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy(*key)
    ranked = salted.withColumn("row", F.row_number().over(order)).join(before, ["length", "part"]).select(
        *names, (F.col("row") - 1 + F.col("before")).alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: the id column, `piece` (from 0), `start` (tokens of the document
    before it), `length`, `ids_crc32`, `sequence_id` and `offset` in the sequence, without gaps.
    Null text counts as empty, a piece of one end token. Null ids and repeated rows are packed
    like any other; an empty table gives no rows; other columns are ignored.
    """
    return place_pieces(stored(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each document ended by id 0."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)
