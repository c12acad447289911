"""Repairs of made-up conversations, compared with a search through all edits."""

import hashlib
import random
from functools import lru_cache

import pytest

from blotter.llm.turn_repair import digest_turns, repair_conversations

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns):
    """Cost, letters and repaired turns of the best edits, by trying every edit at every turn."""
    seen, rows = set(), []
    for role, text in turns:
        blank, again = not text.strip(), (role, text) in seen
        seen.add((role, text))
        rows.append((role, text, blank or again, 0 if text.rstrip()[-1:] in tuple(".!?") else 5))

    @lru_cache(None)
    def best(i, state, inserted):
        ways = [(0, "", ())] if i == len(rows) and state in (0, 3) else []
        def go(cost, letter, role, text, step, following):
            if step in STEPS:
                c, audit, rest = best(following, STEPS[step], inserted + 1 if letter == "I" else 0)
                ways.append((c + cost, letter + audit, ((role, text), *rest)))
        if inserted < 3:
            for role in ("user", "assistant"):
                go(5, "I", role, "", (state, role[0]), i)
        if i < len(rows):
            role, text, drop, more = rows[i]
            c, audit, rest = best(i + 1, state, 0)
            ways.append((c + 2, "D" + audit, rest))
            if not drop:
                go(more, "K", role, text, (state, role[:1]), i + 1)
                for other in ("user", "assistant"):
                    go(1 + more, "R", other, text, (state, other[0]), i + 1)
        return min(ways, default=(10**9, "", ()))

    return best(0, 0, 0)


def test_equals_a_search_through_all_edits(spark):
    rng, rows, want = random.Random(4), [], {}
    for number in range(300):
        turns = []
        for _ in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", ""]) if rng.random() < 0.4 else ["user", "assistant"][len(turns) % 2]
            turns.append((role, f"made up {rng.randint(0, 12)}" + rng.choice(["."] * 6 + ["", "? \n", "!"]) if rng.random() < 0.9 else rng.choice(["", " \t"])))
        rows += [(number, i, *turn) for i, turn in enumerate(turns)]
        want[number] = cheapest(turns)
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conversation bigint, turn int, role string, text string").repartition(5).selectExpr("*", "1 as key"))
    found = {}
    for r in repaired.orderBy("place").collect():
        found.setdefault(r.conversation, []).append((r.role, r.text))
    digests = {r.conversation: r.sha256 for r in digest_turns(repaired).collect()}
    reports = {r.conversation: r for r in report.collect()}
    assert reports.keys() == want.keys()
    for number, (cost, audit, turns) in want.items():
        assert (reports[number].cost, reports[number].audit) == (cost, audit)
        assert tuple(found.get(number, ())) == turns
        if turns:
            assert digests[number] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_faults_are_counted(spark):
    rows = [("a", None, "system", "Made up."), ("a", 1, "user", "One?"), ("a", 1, "user", "One?"), ("a", 4, "assistant", "cut of"), ("a", 5, None, None),
            (None, None, "user", None), ("b", 7, "user", "Yes."), ("b", 9, "assistant", "No.")]
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conversation string, turn bigint, role string, text string"))
    found = {r.conversation: tuple(r)[1:] for r in report.collect()}
    assert found["a"] == (2, 1, 1, 1, 2, 8, "RRDDD")  # cheaper than to keep the cut answer
    assert found[None] == (0, 1, 0, 0, 0, 2, "D") and found["b"] == (1, 0, 0, 0, 0, 0, "KK")
    empty = spark.createDataFrame([], "conversation string, turn bigint, role string, text string")
    assert [x.count() for x in repair_conversations(empty)] == [0, 0]


@pytest.mark.parametrize("size", [3_000])
def test_long_conversations(spark, size):
    turns = spark.range(size).selectExpr("'long' as conversation", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('made up ', id, '.') as text")
    report, repaired = repair_conversations(turns)
    assert report.first().audit == "K" * size and digest_turns(repaired).count() == 1
