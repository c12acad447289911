"""Fingerprints vote by terms, and the permuted tables find what brute force finds."""

import random

import pytest

from blotter.llm.fingerprints import add_fingerprints, near_fingerprints, weighted_simhash
from blotter.llm.words import split_words


def signed(x):
    return x - 2**64 if x >> 63 else x


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_tables_find_all_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = []
    for _ in range(40):
        centre = rng.getrandbits(64)
        prints += [signed(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, radius + 2)))) for _ in range(6)]
    table = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint bigint")
    queries = table.limit(80)
    asked = {r[0] for r in queries.collect()} - {None}
    found = [tuple(r) for r in near_fingerprints(queries, table, radius).collect()]
    distance = {(a, b): bin((a ^ b) & (2**64 - 1)).count("1") for a in asked for b in set(prints)}
    assert sorted(found) == sorted((a, b, d) for (a, b), d in distance.items() if d <= radius)


def test_equal_words_have_equal_fingerprints():
    rng = random.Random(1)
    texts = [" ".join(f"word{rng.randint(0, 99)}" for _ in range(rng.randint(0, 50))).encode() for _ in range(200)]
    together = weighted_simhash(split_words([*texts, *reversed(texts)])).tolist()
    assert together == [int(weighted_simhash(split_words([t]))[0]) for t in [*texts, *reversed(texts)]]
    a, b, c = weighted_simhash(split_words([b"one  word\n", b" one word", b"word"])).tolist()
    assert a == b != c


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 6), (None, "a b", 6)], "doc_id int, text string, fingerprint int")
    rows = add_fingerprints(docs).collect()
    assert sorted(r.fingerprint == 0 for r in rows) == [False, False, True, True]
    assert len({r.fingerprint for r in rows}) == 2
    assert add_fingerprints(docs.where("false")).count() == 0
