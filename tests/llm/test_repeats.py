"""Bytes that repeat earlier text, compared with a search that looks at every string."""

import random

import pytest

from blotter.llm import repeats


def brute_force(rows, length):
    """What stays of each row when strings are looked up one by one in reading order."""
    seen, kept = {}, []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    for i in order:
        data = (rows[i][1] or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], (i, at)) != (i, at):
                covered[at:at + length] = b"\1" * length
        kept.append((rows[i][0], bytes(b for b, c in zip(data, covered) if not c)))
    return sorted(kept, key=repr)


def made_up_texts(rng):
    """Texts made up for the test: copies, edited copies, shared lines of many lengths, and letters that repeat."""
    def words(n):
        return " ".join(rng.choice(["käse", "brot", "und", "wein", "im", "alten", "haus", str(rng.randint(0, 999))]) for _ in range(n))
    passage, rows = words(60), []
    for i in range(120):
        cut = rng.randint(0, 150)
        text = words(rng.randint(0, 60)) + passage[cut:cut + rng.randint(60, 260)] + words(rng.randint(0, 60))
        if i % 5 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1] or ""
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "!", "новый"]) + text[at + rng.randint(0, 3):]
        rows.append((rng.randint(-5, 10**12), text))
    rows += [(20, "a" * 5000), (21, "ab" * 700), (22, "a" * 99), (23, ""), (24, None), (None, passage), (25, "\0" * 300 + "x" * 120)]
    return rows


@pytest.mark.parametrize("length,pack", [(100, 2_000), (60, 2_000), (100, 3)])
def test_equals_brute_force(spark, length, pack):  # a small pack sends common triggers through several packs
    rows = made_up_texts(random.Random(length + pack))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as data", "1 as removed").repartition(5)
    found = repeats.without_repeats(docs, length, pack).collect()
    assert sorted(((r.doc_id, bytes(r.kept)) for r in found), key=repr) == brute_force(rows, length)
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_equal_rows_and_empty_tables(spark):
    text = "made up for the test " * 3 + "0123456789" * 3 + "abcdefghijklmnopqrstuvwxyz" * 2
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other" + text), (2, text)], "doc_id bigint, text string")
    kept = sorted(len(r.kept) for r in repeats.without_repeats(docs).collect())
    assert kept in ([0, 5, len(text), len(text)], [0, 0, 0, len(text) + 5])  # either text of id 1 may come first
    assert repeats.without_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        repeats.without_repeats(docs, 20)
