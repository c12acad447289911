"""Counts against plain Python, and outliers among texts made up for the test."""

import random
import re

import numpy as np

from blotter.llm.outliers import COUNTS, apply_rules, least_determinant, text_statistics


def plain_counts(text):
    """The same counts, step by step."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]


def test_counts_equal_plain_python():
    rng = random.Random(7)
    texts = ["", " ", "a", "é b c d", "x\n x\nx\n\n", "a b c d e f g h " * 3, "# # # # # # # # #", "a b c d e f g h"]
    texts += [" ".join(rng.choices(["a", "bé", "|c", "d\n", "日本"], k=rng.randint(1, 60))) for _ in range(60)]
    found = text_statistics([t.encode() for t in texts])[0]
    assert found.tolist() == [plain_counts(t) for t in texts]


def test_estimate_ignores_a_minority():
    rng = np.random.default_rng(3)
    rows = np.r_[rng.normal(0, 1, (800, 6)), rng.normal(30, 0.1, (150, 6))]
    location, spread = least_determinant(rows)
    assert np.abs(location).max() < 0.3 and np.linalg.eigvalsh(spread).max() < 2


def test_rules_reject_noise_and_keep_prose(spark):
    rng = random.Random(5)

    def prose(mark=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + mark for _ in range(rng.randint(60, 200))) + "."

    rows = [(i, prose("%%%" if i % 10 == 0 else ""), "en", "web" if i % 3 else None) for i in range(600)]
    rows += [(1000, None, None, None), (1001, "too short", "en", "web"), (1002, "a b c d e f g h i j " * 9, "en", "rare"), (1, rows[1][1], "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").selectExpr("*", "'x' as v", "1 as n")
    out = apply_rules(docs).collect()
    assert len(out) == len(rows) and out[0].__fields__[1:6] == COUNTS
    assert {r.doc_id for r in out if r.base_failed} == {1000, 1001, 1002}
    assert {r.doc_id for r in out if not r.kept} == {1000, 1001, 1002} | set(range(0, 600, 10))
    assert apply_rules(docs.where("false")).count() == 0
