"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features and those of the lines
beside it. A document's quality comes from the share of its text in bad lines, by the
forward-backward marginals weighted with the lines' lengths.

Labels mark whole documents. So fitting starts with every line of a bad document as bad,
and then lets the field itself choose which of those lines are bad after all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import byte_slices, split_words
from blotter.sources.tables import read_table

#: Labelled documents that a field is fitted on, chosen by a hash of their id.
FIT_DOCUMENTS = 6_000
#: Rows with at least this score count as good.
GOOD_SCORE = 0.3
#: Features of one line.
FEATURES = 10


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines that hold a word, and each text's edges among them."""
    words = split_words(texts)
    data = words.data
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64) / size

    size = np.maximum(ends - starts, 1)
    after_c3 = np.r_[False, data[:-1] == 0xC3]
    upper = (data >= 65) & (data <= 90) | after_c3 & (data <= 0x9E)
    hashes = words.hashes()
    again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])] if len(hashes) else np.zeros(1, int)
    count = np.maximum(last - first, 1)
    columns = [
        share(upper),
        share(np.isin(data, np.frombuffer(b"#*$%&<>~^_=+\\@{}[]", np.uint8))),
        share(data == ord("|")),
        share(data == ord("!")),
        share((data >= 48) & (data <= 57)),
        share(np.isin(data, np.frombuffer(b".,;:?", np.uint8))),
        np.maximum(again[last] - again[np.minimum(first + 1, last)], 0) / count,
        np.log1p(count),
        np.log1p(size / count),
        count == 1,
    ]
    kept = last > first
    owner = np.searchsorted(words.texts, starts[kept], side="right") - 1
    return (np.stack(columns, axis=1)[kept].astype(np.float64), (ends - starts)[kept],
            np.searchsorted(owner, np.arange(len(texts) + 1)))


def with_neighbours(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in its text, zero where there is none."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    full = np.flatnonzero(np.diff(edges))
    before[edges[full]] = 0
    after[edges[full + 1] - 1] = 0
    return np.hstack([features, before, after])


@dataclass
class LineField:
    """A two-label chain: `weights` and `bias` score a bad line, `steps[a, b]` a step from label a to b."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    slope: float = 8.0
    offset: float = 4.0

    def local_scores(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights + self.bias

    def chain(self, local: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of a bad line, for all texts at once, one line of each per step."""
        sizes = np.diff(edges)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = edges[:-1][order], sizes[order]
        (good_good, good_bad), (bad_good, bad_bad) = self.steps
        forward, backward = local.copy(), np.zeros_like(local)
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest + 1), side="left")  # texts with more lines than this
        for t in range(1, longest):
            at = starts[:active[t]] + t
            odds = forward[at - 1]
            forward[at] += np.logaddexp(good_bad, odds + bad_bad) - np.logaddexp(good_good, odds + bad_good)
        for t in range(longest - 1, 0, -1):
            at = starts[:active[t]] + t
            odds = backward[at] + local[at]
            backward[at - 1] = np.logaddexp(bad_good, odds + bad_bad) - np.logaddexp(good_good, odds + good_bad)
        return forward, backward

    def marginals(self, rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The probability that each line is bad."""
        forward, backward = self.chain(self.local_scores(rows), edges)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))

    def bad_share(self, rows: np.ndarray, lengths: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The expected share of each text in bad lines, by length; a text without words is all bad."""
        total = np.r_[0, np.cumsum(np.c_[self.marginals(rows, edges) * lengths, lengths], axis=0).T[0]] if len(rows) else [0]
        size = np.r_[0, np.cumsum(lengths)]
        bad, size = np.diff(np.asarray(total)[edges]), np.diff(size[edges])
        return np.where(size > 0, bad / np.maximum(size, 1), 1.0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        features, lengths, edges = line_features(texts)
        share = self.bad_share(with_neighbours(features, edges), lengths, edges)
        return 1 / (1 + np.exp(np.clip(self.slope * share - self.offset, -50, 50)))


def _fit_chain(field: LineField, rows: np.ndarray, edges: np.ndarray, bad: np.ndarray, rounds: int) -> None:
    """Gradient ascent (Adam) on the likelihood of the line labels `bad`, with a weak pull towards zero."""
    scaled = (rows - field.mean) / field.scale
    follows = np.ones(len(rows), bool)
    follows[edges[:-1][np.diff(edges) > 0]] = False
    pair = np.flatnonzero(follows)
    seen = np.array([[np.sum((bad[pair - 1] == a) & (bad[pair] == b)) for b in (0, 1)] for a in (0, 1)])
    theta = np.r_[field.weights, field.bias, field.steps.ravel()]
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        field.weights, field.bias, field.steps = theta[:-5], theta[-5], theta[-4:].reshape(2, 2)
        local = scaled @ field.weights + field.bias
        forward, backward = field.chain(local, edges)
        left = bad - 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        before, after = forward[pair - 1], local[pair] + backward[pair]
        joint = np.stack([np.zeros(len(pair)), after, before, before + after], axis=1) + field.steps.ravel()
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        expected = (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)
        slope = np.r_[left @ scaled, left.sum(), seen.ravel() - expected] / len(rows) - 1e-4 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta + 0.1 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    field.weights, field.bias, field.steps = theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2)


def fit_field(features: np.ndarray, lengths: np.ndarray, edges: np.ndarray, good: np.ndarray) -> LineField:
    """Fit a field to the lines of labelled texts; `good` marks the good texts."""
    rows = with_neighbours(features, edges)
    field = LineField(rows.mean(axis=0) if len(rows) else np.zeros(3 * FEATURES),
                      rows.std(axis=0) + 1e-3 if len(rows) else np.ones(3 * FEATURES),
                      np.zeros(3 * FEATURES), 0.0, np.zeros((2, 2)))
    full = np.diff(edges) > 0
    if not len(rows) or good[full].all() or not good[full].any():
        return field
    owner = np.repeat(np.arange(len(good)), np.diff(edges))
    in_bad = ~good[owner]
    bad = in_bad.astype(np.float64)
    for rounds in (120, 60, 60):
        _fit_chain(field, rows, edges, bad, rounds)
        odds = field.marginals(rows, edges)
        worst = np.maximum.reduceat(odds, edges[:-1][full])[np.cumsum(full)[owner] - 1]
        bad = (in_bad & ((odds > 0.5) | (odds == worst))).astype(np.float64)
    share = field.bad_share(rows, lengths, edges)[full]
    _calibrate(field, share, good[full].astype(np.float64))
    return field


def _calibrate(field: LineField, share: np.ndarray, good: np.ndarray) -> None:
    """Newton steps for the logistic curve from a text's bad share to the probability that it is good."""
    table = np.c_[-share, np.ones(len(share))]
    theta = np.array([8.0, 4.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(table @ theta, -50, 50)))
        slope = table.T @ (good - p) - 0.05 * (theta - [8.0, 4.0])
        theta = theta + np.linalg.solve((table * (p * (1 - p))[:, None]).T @ table + 0.05 * np.eye(2), slope)
    field.slope, field.offset = map(float, theta)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> LineField:
    """Fit a field on all lines of up to `most` documents of `docs` that `labels` (doc_id, quality) marks and that aren't held out.

    Null ids and labels are left out, and so are documents without words. Without both kinds
    of label the field scores every document that has words alike.
    """
    chosen = labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy(
        "doc_id").agg(F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `most` ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column("text")):
                features, lengths, edges = line_features(part)
                for i, quality in enumerate(batch.column("quality").slice(done, len(part)).to_pylist()):
                    cut = slice(edges[i], edges[i + 1])
                    if edges[i] < edges[i + 1]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([quality], pa.int32()), pa.array([features[cut].astype("<f4").tobytes()]),
                             pa.array([lengths[cut].astype("<i8").tobytes()])], names=["quality", "features", "lengths"])
                done += len(part)

    rows = sorted(texts.mapInArrow(run, "quality int, features binary, lengths binary").collect())
    lengths = [np.frombuffer(r.lengths, "<i8") for r in rows]
    features = np.frombuffer(b"".join(r.features for r in rows), "<f4").reshape(-1, FEATURES).astype(np.float64)
    edges = np.cumsum([0, *map(len, lengths)])
    return fit_field(features, np.concatenate([np.zeros(0, np.int64), *lengths]), edges,
                     np.array([r.quality > 0 for r in rows], bool))


def score_quality(docs: DataFrame, field: LineField, keep: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that the text is good, to the columns `keep` (all by default) of every row.

    Null and blank texts score lowest. A column called `score` in `docs` is replaced.
    """
    names = [c for c in keep or docs.columns if c != "score"]
    inner = docs.select(*[F.col(f"`{c}`") for c in names], F.col("text").alias("_scored_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.scores(part) for part in byte_slices(batch.column(len(names)))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *scores]))], names=[*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inner.schema[:-1])
    return inner.mapInArrow(run, f"{schema}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents with a field learnt from the labels table."""
    docs = read_table(spark, folder, "documents")
    field = learn_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, field, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
