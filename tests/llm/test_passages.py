"""Planted passages, exact and edited, are found with their places; other text is left alone."""

import random

import numpy as np
import pyarrow as pa

from blotter.llm.passages import _join_stretches, align, chain_matches, repeated_passages, without_passages


def align_one(text, other):
    together = align([b"some words before", text, b""], [b"other", other, b"x"])
    assert together[0] == together[2] == []
    return together[1]


def prose(rng, n):
    """Words made up for the test."""
    return [f"{rng.choice('bdfgklmn')}{rng.choice('aeioué')}{rng.randint(0, 4000)}" for _ in range(n)]


def edited(rng, words):
    """A copy with about one word in twenty replaced, dropped or doubled."""
    out = []
    for w in words:
        step = rng.random()
        out += ["other"] if step < 0.02 else [] if step < 0.035 else [w, w] if step < 0.05 else [w]
    return out


def test_planted_passages_are_found(spark):
    rng = random.Random(3)
    exact, fuzzy, short = prose(rng, 60), prose(rng, 150), prose(rng, 30)
    rows, planted = [], {}
    for i in range(60):
        body = prose(rng, rng.randint(20, 300))
        insert = {0: exact, 1: edited(rng, fuzzy), 2: short}.get(i % 4, [])
        at = rng.randint(0, len(body))
        rows.append((i, " ".join(body[:at] + insert + body[at:])))
        if i % 4 < 2:
            before = len(" ".join(body[:at]).encode()) + (at > 0)
            planted[i] = before, before + len(" ".join(insert).encode())
    rows += [(100, None), (101, ""), (102, "too short"), (None, rows[3][1]), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as key", "doc_id as start")
    found = repeated_passages(docs)
    spans = {}
    for r in found.collect():
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
        assert r.other_id in planted or {r.doc_id, r.other_id} == {None, 3}
    copies = [i for i in spans if i in (None, 3)]
    assert len(copies) == 1  # of two whole copies one stays
    missing = [i for i in planted if i not in spans]
    assert len({i % 4 for i in missing}) == len(missing) == 2  # one document keeps each passage
    for i in spans.keys() - {None, 3}:
        (start, end), (low, high) = spans[i][0], planted[i]
        slack = 150 if i % 4 else 10  # edits near an edited copy's ends may hide the words outside them
        assert len(spans[i]) == 1 and abs(start - low) <= slack and abs(end - high) <= slack, i
    clean = {(r.doc_id, r.text) for r in without_passages(docs, found).collect()}
    texts = dict(rows[:60])
    for i, text in clean:
        if i is not None and i < 60 and i not in spans:
            assert text == texts[i]
        elif i in planted:
            (a, b), data = spans[i][0], texts[i].encode()
            assert text.split() == (data[:a].decode() + " " + data[b:].decode()).split()
    assert repeated_passages(docs.where("false")).count() == 0


def best_chain_score(here, there):
    """The best chain's score by trying every predecessor."""
    score = []
    for j in range(len(here)):
        new = min(5, here[j] - here[j - 1]) if j else 5
        options = [s - 0.1 * (here[j] + there[j] - here[i] - there[i]) for i, s in enumerate(score) if there[i] < there[j]]
        gain = max(options, default=-1)
        score.append(new + gain if gain > 0 else 5)
    return score


def test_chains_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = int(rng.integers(1, 40))
        here, there = np.cumsum(rng.integers(1, 12, n)), rng.permutation(200)[:n]
        score = best_chain_score(here.tolist(), there.tolist())
        chains = chain_matches(here, there)
        assert sorted(np.concatenate(chains).tolist()) == list(range(n))
        assert score[chains[0][-1]] == max(score)
        assert all((np.diff(there[c]) > 0).all() and (np.diff(here[c]) > 0).all() for c in chains)


def test_alignment_joins_stretches_around_edits():
    words = [f"w{i}" for i in range(100)]
    other = words[:50] + ["new", "words"] + words[51:]
    assert align_one(" ".join(words).encode(), " ".join(other).encode()) == [(0, len(" ".join(words)), 100)]
    assert align_one(b"a b c", b"a b c d e f") == []


def test_passages_of_repeated_lines():
    # Made-up text: a copied paragraph that says the same lines over and over.
    lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(3)]
    text, own = "\n".join(lines * 4), " ".join(f"own{i}" for i in range(30))
    data = f"{own} {text}".encode()
    assert align_one(data, text.encode()) == [(len(own) + 1, len(data), 144)]
    assert align_one(text.encode(), ("z " * 9 + text).encode()) == [(0, len(text), 144)]


def test_common_phrases_do_not_hide_a_longer_passage(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 200, 10):  # two documents share 60 words, and eight others hold the same phrases in other orders
        shared = prose(rng, 60)
        phrases = [shared[k:k + 10] for k in range(0, 60, 10)]
        for j in range(10):
            part = shared if j < 2 else [w for p in rng.sample(phrases, 6) for w in [*p, *prose(rng, 3)]]
            rows.append((i + j, " ".join(prose(rng, 40) + part + prose(rng, 40))))
    found = {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i - i % 10 for i in found if i % 10 < 2} == set(range(0, 200, 10))


def test_edited_copies_are_found(spark):
    rng = random.Random(5)
    rows, cases = [], [(55, 0.1, 38), (120, 0.1, 40), (120, 0.2, 39)]  # words, share of them replaced, copies found of 40
    for case, (size, share, _) in enumerate(cases):
        for i in range(40):
            words = prose(rng, size)
            copy = list(words)
            for k in rng.sample(range(size), int(size * share)):
                copy[k] = prose(rng, 1)[0]
            rows += [(case * 1000 + 2 * i + j, " ".join(prose(rng, 60) + part + prose(rng, 60))) for j, part in enumerate((words, copy))]
    found = {r.doc_id // 2 for r in repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for case, (_, _, least) in enumerate(cases):
        assert sum(i // 500 == case for i in found) >= least, case


def test_stretches_join_across_batches():
    """Stretches of a document that come in several batches are one passage if they touch; short ones go."""
    names = ["key", "doc_id", "other_id", "start", "end", "words"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows]) for rows in (
        [(1, 10, 20, 0, 100, 20), (1, 10, 21, 101, 200, 20)], [(1, 10, 22, 150, 250, 20), (1, 10, 20, 300, 400, 49)],
        [(2, 11, 20, 300, 700, 60)])]
    found = [tuple(row.values()) for batch in _join_stretches(iter(batches)) for row in batch.to_pylist()]
    assert found == [(1, 10, 20, 0, 250, 50), (2, 11, 20, 300, 700, 60)]
