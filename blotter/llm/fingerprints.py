"""SimHash fingerprints of texts, and the fingerprints near to given ones.

A text's terms are its pairs of neighbouring words. Each term's hash votes on 64 signed
bits, with the term's length as its weight, since long terms are rarer than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import Words, byte_slices, mix, shingle_hashes, split_words

BITS = 64
_SIGNS = 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1) - 1


def weighted_simhash(words: Words) -> np.ndarray:
    """The fingerprint of each text; zero without words. Equal word sequences get equal fingerprints."""
    count = np.diff(words.edges)
    hashes, sizes = words.hashes(), words.ends - words.starts
    pair = np.zeros(len(hashes), bool)
    pair[:-1] = True
    pair[words.edges[1:][count > 0] - 1] = False
    terms = np.r_[shingle_hashes(hashes, 2), np.zeros(min(1, len(hashes)), np.uint64)]
    weights = sizes + np.r_[sizes[1:], np.zeros(min(1, len(hashes)), np.int64)]
    lone = words.edges[:-1][count == 1]  # a text of one word has that word as its term
    terms[lone], weights[lone], pair[lone] = mix(hashes[lone]), sizes[lone], True
    owner = words.owner()[pair] * 256
    octets = terms[pair].astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = [
        np.bincount(owner + octets[:, i], weights[pair], minlength=256 * len(count)).reshape(-1, 256) @ _SIGNS
        for i in range(8)
    ]
    return np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<u8").ravel()


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the text's fingerprint as the signed 64-bit column `name`, after all other columns of every row.

    Null and blank texts have fingerprint zero. A column called `name` in `docs` is replaced.
    """
    names = [c for c in docs.columns if c != name]
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [weighted_simhash(split_words(part)) for part in byte_slices(batch.column(at))]
            prints = np.concatenate([np.zeros(0, np.uint64), *prints]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], names=[*names, name])

    inner = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inner.schema)
    return inner.mapInArrow(run, f"{schema}, `{name}` bigint")


def hex_print(fingerprint: str) -> Column:
    """A fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of two texts' weighted terms from their fingerprints' differing bits, at least 0."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(F.col(a).bitwiseXOR(F.col(b))) * F.lit(np.pi / BITS)))


def block_masks(radius: int, spare: int = 2) -> list[int]:
    """One mask for each permuted table: fingerprints within `radius` bits agree under at least one.

    The 64 bits are cut into `radius + spare` blocks. At most `radius` of them can differ, so some `spare` agree.
    """
    blocks = radius + spare
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    joined = [reduce(int.__or__, chosen) for chosen in combinations(masks, spare)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in joined]


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (`query`, `fingerprint`) of distinct fingerprints that differ in at most `radius` bits, once each.

    Both tables hold a column `fingerprint`. Every permuted table brings the bits of some
    blocks to the front and is searched by them, as one equality join; null fingerprints and
    repeated ones add nothing. Equal fingerprints are a pair with distance 0.
    """
    masks = block_masks(radius)

    def tables(df: DataFrame, name: str) -> DataFrame:
        rows = F.explode(F.array(*[
            F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("front")) for i, m in enumerate(masks)]))
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, rows.alias("row")).select(name, "row.*")

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    # The first table in which two fingerprints agree reports them.
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "front"]).where(
        (F.bit_count(differing) <= radius) & (first == F.col("table"))).select(
        "query", "fingerprint", F.bit_count(differing).alias("distance"))
