"""Line labels and document scores, on texts made up for the test."""

import itertools
import random

import numpy as np
import pytest

from blotter.llm.quality import LineField, held_out, learn_quality, line_features, score_quality


def text(rng, good):
    lines = []
    for _ in range(rng.randint(1, 8)):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(4, 12))]
        noisy = not good and (not lines or rng.random() < 0.7)
        lines.append(" ".join(w + "%%%" for w in words) if noisy else " ".join(words) + ".")
    return "\n".join(lines)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    docs = table.select("doc_id", "text", "quality").withColumnRenamed("quality", "score")
    field = learn_quality(docs, table.select("doc_id", "quality"))
    scored = score_quality(docs, field).join(table.select("doc_id", "quality"), "doc_id").where(held_out()).collect()
    assert len(scored) > 50
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, " \n "), (2, "a")], "doc_id bigint, text string")
    out = score_quality(odd, field).collect()
    assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
    assert score_quality(odd.where("false"), field).count() == 0


def test_no_labels_give_equal_scores(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "%%% $$$")], "doc_id bigint, text string")
    field = learn_quality(docs, spark.createDataFrame([(1, None)], "doc_id bigint, quality int"))
    assert len({r.score for r in score_quality(docs, field).collect()}) == 1


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    edges = np.array([0, 1, 1, 6, 10])
    local, steps = rng.normal(size=10), rng.normal(size=(2, 2))
    field = LineField(np.zeros(1), np.ones(1), np.ones(1), 0.0, steps)
    found = field.marginals(local[:, None], edges)
    for a, b in itertools.pairwise(edges):
        total, bad = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(labels, local[a:b]) + sum(steps[x, y] for x, y in itertools.pairwise(labels)))
            total, bad = total + weight, bad + weight * np.array(labels)
        assert found[a:b] == pytest.approx(bad / total)


def test_features_do_not_depend_on_the_texts_beside():
    texts = [b"One two two\n\n%% x", b"", b"\n", "É É|!".encode()]
    together, lengths, edges = line_features(texts)
    assert np.diff(edges).tolist() == [2, 0, 0, 1]
    for i, t in enumerate(texts):
        alone = line_features([t])
        assert np.array_equal(alone[0], together[edges[i]:edges[i + 1]])
