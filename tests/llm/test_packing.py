"""Packing places every token once, in as few sequences as brute force on small cases."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest

from blotter.llm.packing import WordTokens, complete_bins, pack_documents

from tests.llm.test_bpe import TEXTS


def fewest_bins(items, capacity):
    """The least number of bins by trying every placement."""
    items = sorted(items, reverse=True)

    @lru_cache(None)
    def place(i, rooms):
        if i == len(items):
            return len(rooms)
        options = [place(i + 1, tuple(sorted(rooms[:j] + (r - items[i],) + rooms[j + 1:])))
                   for j, r in enumerate(rooms) if r >= items[i]]
        return min([*options, place(i + 1, tuple(sorted((*rooms, capacity - items[i]))))])

    return place(0, ())


def test_bins_are_as_few_as_brute_force_finds():
    rng = random.Random(5)
    for _ in range(40):
        capacity = rng.choice([10, 17, 24])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bins = complete_bins(np.bincount(items, minlength=capacity + 1), capacity)
        assert sorted(x for lengths, times in bins for x in lengths * times) == sorted(items)
        assert all(sum(lengths) <= capacity for lengths, _ in bins)
        assert sum(times for _, times in bins) == fewest_bins(items, capacity), items


def test_many_items_of_one_token():
    counts = np.zeros(2049, np.int64)
    counts[[1, 30, 2000]] = 100_000, 7, 3
    bins = complete_bins(counts, 2048)
    assert sum(times for _, times in bins) == -(-106_210 // 2048)
    assert sum(lengths.count(1) * times for lengths, times in bins) == 100_000


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_match_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    texts = [*TEXTS, "İstanbul ΣΑΣ <|startoftext|> x<|endoftext|>y", "a<| b|>", "ﬁne Å Å"]
    for text, ids in zip(texts, WordTokens(vocabulary).encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_ids_of_every_character_match_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    tokens = WordTokens(vocabulary)
    for start in range(0, 0x110000, 0x4000):
        characters = [chr(c) for c in range(start, start + 0x4000) if not 0xD800 <= c < 0xE000]
        texts = [" ".join(f"a{c}1{c}B" for c in characters[i:i + 64]) for i in range(0, len(characters), 64)]
        for ids, text in zip(tokens.encode(texts), texts):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_fill_sequences_without_gaps(spark, vocabulary):
    rows = [(1, None), (2, "a b c"), (2, "a b c"), (None, "d"), (5, "word " * 100), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as length", "0 as part")
    packed = pack_documents(docs, vocabulary, capacity=16).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 16
    assert sum(r.length for r in packed) == 1 + 4 + 4 + 2 + 101 + 1
    assert len(sequences) == -(-113 // 16)
    assert [r.length for r in sorted((r for r in packed if r.doc_id == 5), key=lambda r: r.piece)] == [16] * 6 + [5]
    assert {r.ids_crc32 for r in packed if r.doc_id == 1} == {zlib.crc32(bytes(4))}
    assert pack_documents(docs.where("false"), vocabulary).count() == 0
