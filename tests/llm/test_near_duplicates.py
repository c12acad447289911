"""Fingerprint links and groups against brute force over all pairs."""

import random

import pytest
import xxhash

from blotter.llm.near_duplicates import fingerprint_links, near_duplicate_groups, simhash


def groups_by_brute_force(prints, distance):
    """Smallest number reachable from each number over pairs within the distance."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {p: find(p) for p in prints}


def signed(x):
    return x - 2**64 if x >> 63 else x


def near_prints(seed, centres, copies, flips):
    rng = random.Random(seed)
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(copies):
            x = centre
            for bit in rng.sample(range(64), rng.randint(0, flips)):
                x ^= 1 << bit
            out.add(signed(x))
    return sorted(out)


@pytest.mark.parametrize("distance,copies", [(1, 5), (2, 6), (3, 6), (2, 400)])
def test_links_join_the_same_prints_as_brute_force(spark, distance, copies):
    prints = near_prints(distance, 3 if copies > 100 else 25, copies, distance + 1)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), distance).collect()
    expected = groups_by_brute_force(prints, distance)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {p: find(p) for p in prints} == expected


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tthree four  five"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash(text) == expected
    assert simhash("Two WORDS") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_groups_of_odd_rows(spark):
    # Made-up texts: copies, a blank and a null text, a repeated row and a row without an id.
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(7, long), (3, long), (3, long), (5, None), (9, " "), (None, long), (8, "something else entirely here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as fingerprint", "2 as a")
    found = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 3), (3, 3), (3, 3), (5, 5), (7, 3), (8, 8), (9, 5)]
    assert near_duplicate_groups(docs.where("false")).count() == 0
