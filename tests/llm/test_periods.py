"""Periodic runs of made-up texts, compared with a search through all periods and places."""

import random

from blotter.llm.periods import periodic_runs


def brute_force(words):
    """Every maximal stretch with its smallest period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts(rng):
    """Made-up texts: loops of many periods, loops within loops, edits within them, and few different words."""
    for i in range(400):
        few = rng.choice([2, 3, 10, 1000])
        words = [f"w{rng.randint(0, few)}" for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            loop = [f"v{rng.randint(0, few)}" for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 30]))]
            loop = loop * rng.randint(2, 5) + ["é"] if rng.random() < 0.3 else loop
            words += (loop * 30)[:rng.randint(10, 150)]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "edit"
            words += [f"w{rng.randint(0, few)}" for _ in range(rng.randint(0, 10))]
        yield i, rng.choice([" ", "\n", " \t "]).join(words)
    yield from [(1000, None), (1001, ""), (1002, " \n "), (1003, "a " * 5_000), (1004, "a b " * 11 + "a"), (1005, "a b " * 12), (1005, "a b " * 12), (None, "x " * 24)]


def test_equals_brute_force(spark):
    rows = list(texts(random.Random(2)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as runs", "'x' as start")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    source = dict(rows)
    for r in found:
        words = (source[r.doc_id] or "").split()
        want = brute_force(words) if r.doc_id != 1003 else [(0, 5_000, 1)]
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        again = {i for start, length, q in want for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        assert r.n_words == len(words)
