"""The encoder gives the ids of the `tokenizers` library, and its ids decode to the same text."""

import hashlib
import os

import numpy as np
import pytest

from blotter.llm.bpe import ByteBpe, decode_documents, encode_documents

# Texts made up for the test: merges that overlap, white space of every kind, joined letters, special tokens.
TEXTS = [
    "", " ", "a", "aaaaaaaaaa aaaa", "Hello  world\n\n\t x", "don't they'll I'M", "naïve café ÀÉÎ ßß", "日本語 テスト 🙂👩‍👩‍👧",
    "1234567 3.14 1,000", "tab\tand nbsp em", "end<|endoftext|>start <|endoftext|>", "x" * 3000, "\r\n \r\n", "é ́",
    "trailing   ", "   leading", "a \n b", "\x00\x01 control", "mixed 漢字and latin",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_text_match_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    own = ByteBpe(vocabulary)
    for text, ids in zip(TEXTS, own.encode(TEXTS)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False), text


def test_documents_round_trip_with_nulls_and_extra_columns(spark, vocabulary):
    rows = [(1, None, "x"), (1, "two  words", "x"), (None, "two  words", None), (4, "é" * 5000, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    encoded = encode_documents(docs, vocabulary).collect()
    assert sorted(r.n_tokens for r in encoded) == sorted([0, 3, 3, next(r.n_tokens for r in encoded if r.doc_id == 4)])
    empty = next(r for r in encoded if r.n_tokens == 0)
    assert empty.ids_sha256 == empty.decoded_sha256 == hashlib.sha256(b"").hexdigest()
    back = decode_documents(spark.createDataFrame(encoded), vocabulary).collect()
    assert sorted(r.text for r in back) == sorted(r[1] or "" for r in rows)
    assert encode_documents(docs.where("false"), vocabulary).count() == 0


def test_digest_covers_little_endian_ids(spark, vocabulary):
    row = encode_documents(spark.createDataFrame([(1, "two words")], "doc_id bigint, text string"), vocabulary).first()
    assert row.ids_sha256 == hashlib.sha256(np.array(row.token_ids, "<u4").tobytes()).hexdigest()
