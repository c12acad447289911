"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Each group's usual statistics are estimated by the minimum covariance determinant: the
location and covariance of those three quarters of the texts whose covariance has the least
determinant. A text is rejected if its Mahalanobis distance from them is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.stages import stored
from blotter.llm.words import Words, byte_slices, shingle_hashes, split_words
from blotter.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Transformed statistics: word length, and the shares of symbols, capitals, other marks, repeated lines and words.
SIZE = 6
#: The least standard deviation of each statistic, so that one that most texts share cannot reject every other text.
FLOOR = np.array([0.08, 0.04, 0.06, 0.05, 0.2, 0.2])
#: Texts that one estimate is made from; larger groups are estimated in random parts and averaged.
PART_ROWS = 1_000
#: Weight, in texts, of the estimate for all texts in that of a single group.
SHARED_ROWS = 50
#: Words at which a text's distance counts half, as a short text's shares vary by chance.
HALF_WORDS = 25
#: Largest squared Mahalanobis distance of a text that is kept: the 0.999 quantile of chi-squared with SIZE degrees.
MOST_DISTANCE = 22.46
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Per text, the words inside runs of `window` words that the text holds twice or more, the first included."""
    keys = shingle_hashes(words.hashes(), window)
    owner = words.owner()
    inside = np.flatnonzero(owner[:len(keys)] == owner[window - 1:]) if len(keys) else np.zeros(0, np.int64)
    order = inside[np.lexsort((keys[inside], owner[inside]))]
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, np.minimum(twice + window, len(owner)), -1)
    total = np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)]
    return np.diff(total[words.edges])


def text_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of COUNTS and the transformed statistics of each text."""
    words = split_words(texts)
    data = words.data
    letters = (data & 0xC0) != 0x80
    letters[np.isin(data, np.arange(9, 14)) | (data == 32)] = False

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.texts, dtype=np.int64) if len(texts) else np.zeros(0, np.int64)

    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    n_lines = np.fromiter(map(len, lines), np.int64, len(texts))
    count, chars = np.diff(words.edges), per_text(letters)
    symbols = per_text(np.isin(data, _SYMBOLS))
    copies = n_lines - np.fromiter((len(set(x)) for x in lines), np.int64, len(texts))
    again = repeated_words(words)
    upper = per_text((data >= 65) & (data <= 90))
    marks = per_text((data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 127))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.sqrt(part / np.maximum(whole, 1))

    vectors = [np.log((chars + 5) / (count + 1)), share(symbols, chars), share(upper, chars), share(marks - np.minimum(symbols, marks), chars),
               share(copies, n_lines), share(again, count)]
    return np.stack([count, chars, symbols, copies, again], axis=1), np.stack(vectors, axis=1)


def least_determinant(rows: np.ndarray, share: float = 0.75) -> tuple[np.ndarray, np.ndarray]:
    """Location and covariance of the `share` of `rows` with the least determinant that C-steps reach.

    The steps start from the rows nearest to the median, in units of the median deviation, and
    from those nearest to it in rank; each keeps the rows nearest to the last estimate.
    """
    keep = max(1, int(np.ceil(share * len(rows))))
    middle = np.median(rows, axis=0)
    deviation = np.maximum(1.4826 * np.median(np.abs(rows - middle), axis=0), FLOOR)
    ranks = np.argsort(np.argsort(rows, axis=0, kind="stable"), axis=0, kind="stable") - (len(rows) - 1) / 2
    best = None
    for start in ((((rows - middle) / deviation) ** 2).sum(axis=1), (ranks**2).sum(axis=1)):
        chosen = np.argsort(start, kind="stable")[:keep]
        for _ in range(30):
            location = rows[chosen].mean(axis=0)
            centred = rows[chosen] - location
            spread = centred.T @ centred / keep + np.diag(FLOOR**2)
            all_centred = rows - location
            distance = (all_centred @ np.linalg.inv(spread) * all_centred).sum(axis=1)
            nearest = np.sort(np.argsort(distance, kind="stable")[:keep])
            if np.array_equal(nearest, np.sort(chosen)):
                break
            chosen = nearest
        size = np.linalg.slogdet(spread)[1]
        if best is None or size < best[0]:
            best = size, location, spread
    return best[1], best[2]


def statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, the statistics `v` and the group `stratum` of its language and source."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column(1)):
                counts, vectors = text_statistics(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), *map(pa.array, counts.T), pa.array(list(vectors)),
                     batch.column(2).slice(done, len(part))], names=["doc_id", *COUNTS, "v", "stratum"])
                done += len(part)

    schema = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, v array<double>, stratum bigint"
    return docs.select("doc_id", "text", F.xxhash64("lang", "source").alias("stratum")).mapInArrow(run, schema)


def group_estimates(stats: DataFrame) -> DataFrame:
    """Robust `location` and `spread` of each stratum's statistics, from all of its rows.

    A stratum is dealt into parts of about PART_ROWS rows by a hash; the estimates of its parts are averaged.
    """
    parts = stats.groupBy("stratum").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    # One key for both, or Spark would keep a whole stratum in the task that the join put it in.
    part = F.xxhash64("stratum", F.pmod(F.xxhash64("doc_id", "v"), "parts"))
    dealt = stats.join(parts, "stratum").select("stratum", "v", part.alias("part"))

    def run(table: pa.Table) -> pa.Table:
        rows = np.array(table.column("v").to_pylist())
        location, spread = least_determinant(rows)
        return pa.table({"stratum": table.column("stratum")[:1], "n": [len(rows)],
                         "estimate": [np.r_[location, spread.ravel()].tolist()]})

    found = dealt.groupBy("part").applyInArrow(run, "stratum bigint, n bigint, estimate array<double>")
    return found.groupBy("stratum").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("estimate")[i] * F.col("n")) / F.sum("n") for i in range(SIZE + SIZE * SIZE)]).alias("estimate"))


def add_distances(stats: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add each row's squared Mahalanobis `distance` from its stratum's estimate, less for short texts."""
    shared = estimates.agg(F.array(*[
        F.sum(F.col("estimate")[i] * F.col("n")) / F.sum("n") for i in range(SIZE + SIZE * SIZE)])).first()[0]
    shared = np.array(shared, np.float64)
    names = ["doc_id", *COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(len(names)).flatten().to_numpy().reshape(-1, SIZE)
            own = batch.column(len(names) + 1).flatten().to_numpy().reshape(-1, SIZE + SIZE * SIZE)
            n = batch.column(len(names) + 2).to_numpy()[:, None]
            estimate = (n * own + SHARED_ROWS * shared) / (n + SHARED_ROWS)
            centred = rows - estimate[:, :SIZE]
            solved = np.linalg.solve(estimate[:, SIZE:].reshape(-1, SIZE, SIZE), centred[:, :, None])[:, :, 0]
            words = batch.column(1).to_numpy()
            distance = (centred * solved).sum(axis=1) * words / (words + HALF_WORDS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(distance)], names=[*names, "distance"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.join(estimates, "stratum").select(*names, "v", "estimate", "n").mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, distance double")


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge every row of `docs` (doc_id, text, lang, source): its counts, `base_failed`, `kept` and `distance`.

    Texts of under 20 words fail, as do those with over 30 % of their words in repeated runs of
    eight. Others are kept up to a distance of MOST_DISTANCE. Null text counts as empty and
    fails; a null language or source is a group of its own; repeated rows are judged alike.
    """
    stats = stored(statistics(docs), "statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return add_distances(stats, stored(group_estimates(stats), "estimates")).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("distance") <= MOST_DISTANCE)).alias("kept"), "distance")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return apply_rules(read_table(spark, folder, "documents"))
