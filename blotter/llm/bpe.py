"""Byte-level BPE encoding and decoding with batched NumPy merge rounds.

The symbols of many words lie in one flat array. In each round a binary search
over the sorted pair keys ranks every adjacent pair, the lowest rank of each
word is found, and all its occurrences merge at once; words without a known
pair leave the round. Only distinct words of a task are merged, see `units`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from blotter.llm.units import MAX_UNITS, UnitStore, text_slices
from blotter.sources.tables import read_table

#: How the byte-level vocabulary cuts text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """The merges of a byte-level BPE model in the `tokenizers` JSON format, sorted for binary search.

    A model may mark the last symbol of each word with a suffix.
    """

    def __init__(self, model: dict):
        vocab, merges, end = model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        self.byte_ids, self.last_ids = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte], self.last_ids[byte] = vocab[letter], vocab[letter + end]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]

    def pair_ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pair that begins at each position of `at`; NO_PAIR where none does."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.ranks[found], NO_PAIR), self.made[found]

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, each merged on its own: (flat ids, ids per word)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        ids = self.byte_ids[text]
        last = np.cumsum(lengths) - 1
        ids[last] = self.last_ids[text[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        rank, made = self.pair_ranks(ids, word, np.arange(len(ids)))
        done_ids, done_words = [], []
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            ended = lowest == NO_PAIR
            run = np.flatnonzero((rank == lowest) & ~ended)
            # Of overlapping occurrences, as in "aaa", every second one from the left merges.
            start = np.r_[True, np.diff(run) != 1][: len(run)]
            if not start.all():
                run = run[(run - run[start][np.cumsum(start) - 1]) % 2 == 0]
            ids[run] = made[run]
            stay = ~ended
            stay[run + 1] = False
            done_ids.append(ids[ended])
            done_words.append(word[ended])
            merged = (np.cumsum(stay) - 1)[run]
            ids, word, rank, made = ids[stay], word[stay], rank[stay], made[stay]
            # Only pairs that hold a merged symbol are ranked anew.
            for at in (merged, merged[merged > 0] - 1):
                rank[at], made[at] = self.pair_ranks(ids, word, at)
        flat = np.concatenate(done_ids) if done_ids else ids
        owner = np.concatenate(done_words) if done_words else word
        return flat[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the `tokenizers` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()
                       if token not in self.special}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        self.merges = MergeTable(spec["model"])
        self.words = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.after_space = UnitStore(lambda units: self.encode_units([" " + u for u in units]))
        self.exact = UnitStore(self.encode_units)

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short texts without special tokens, the words of each merged separately."""
        numbers: dict[str, int] = {}
        found, counts = [], []
        for unit in units:
            words = self.words.findall(unit)
            counts.append(len(words))
            found += [numbers.setdefault(w, len(numbers)) for w in words]
        flat, lengths = self.merges.merge_words([w.encode("utf-8", "replace") for w in numbers])
        starts = np.cumsum(lengths) - lengths
        at = np.array(found, np.int64)
        ends = np.r_[0, np.cumsum(lengths[at])]
        edges = np.r_[0, np.cumsum(np.array(counts, np.int64))]
        shift = np.repeat(starts[at] - ends[:-1], lengths[at])
        return flat[shift + np.arange(ends[-1])], np.diff(ends[edges])

    def _plan(self, text: str) -> list[tuple[UnitStore, np.ndarray] | int]:
        """Where the ids of a text come from: numbered units and special ids, in order.

        Spaces that follow a visible character always begin a token, so such text
        splits at them. Text with longer white space is cut by the pattern as a whole.
        """
        steps: list[tuple[UnitStore, np.ndarray] | int] = []
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            if part in self.special:
                steps.append(self.special[part])
            elif part:
                if self.wide.search(part):
                    steps.append((self.exact, self.exact.look_up(self.words.findall(part))))
                else:
                    head, *rest = part.split(" ")
                    steps.append((self.exact, self.exact.look_up([head] if head else [])))
                    steps.append((self.after_space, self.after_space.look_up(rest)))
        return steps

    #: White space before a space, where a split at the space could part a token.
    wide = regex.compile(r"\s ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, special tokens recognised, as unsigned 32-bit integers."""
        for store in (self.after_space, self.exact):
            if len(store.numbers) > MAX_UNITS:
                store.clear()
        plans = [self._plan(t) for t in texts]
        self.after_space.fill()
        self.exact.fill()
        return [
            np.concatenate([np.zeros(0, np.uint32),
                            *(np.array([s], np.uint32) if isinstance(s, int) else s[0].ids(s[1]) for s in plan)])
            for plan in plans
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per input row: the id column, `n_tokens`, `ids_sha256` (of the ids as
    little-endian unsigned 32-bit integers), `decoded_sha256` (of the decoded text in UTF-8)
    and, if `with_ids`, `token_ids`. Null text counts as empty: no tokens. Repeated rows and
    null ids are kept; other columns are ignored. `vocabulary` must be readable on every node.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1).to_pylist()):
                ids = bpe.encode(texts)
                columns = [
                    batch.column(0).slice(done, len(texts)),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]),
                ]
                names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))
                    names.append("token_ids")
                done += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema + (", token_ids array<bigint>" if with_ids else ""))


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     ids_col: str = "token_ids") -> DataFrame:
    """The text of every list of token ids; a null list gives empty text."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            texts = [bpe.decode(np.array(x or [], np.int64)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, text string")


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Length and digest of every document's byte-level token ids, and a digest of the text they decode to."""
    import os

    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, folder, "documents"), vocabulary, with_ids=False)
