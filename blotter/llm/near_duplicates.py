"""Near-duplicate groups of documents by SimHash fingerprints and pigeonring filtering.

Two fingerprints within `d` bits are cut into m = 2d + 1 ring segments. Some chain of
consecutive segments then keeps every prefix of length l within its share l * d / m of the
differences, so its first two segments agree. Only fingerprints that share two consecutive
segments become candidates, the longer prefixes prune them, and the whole distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.stages import components, stored
from blotter.sources.tables import read_table

BITS = 64
#: From here on, listing a bucket member's 65 one-bit neighbours costs less than pairing it with all others.
PAIRED_BUCKET = 2 * (BITS + 1)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text: the majority of its word shingles' XXH64 hashes, bit by bit.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words than a
    shingle is one shingle, and one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(seed))), np.uint64)
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    votes = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row (id, `fingerprint` as a signed 64-bit integer) per row of `docs`."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


def ring_masks(distance: int) -> list[int]:
    """Bit masks of the 2 * distance + 1 ring segments, nearly equal in width."""
    edges = [round(i * BITS / (2 * distance + 1)) for i in range(2 * distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _chain(start: int, length: int, masks: list[int]) -> int:
    return _signed(reduce(int.__or__, (masks[(start + i) % len(masks)] for i in range(length))))


def within_budgets(start: Column, differing: Column, distance: int) -> Column:
    """Whether the ring chain from segment `start` keeps each of its prefixes within its share of differences."""
    masks = ring_masks(distance)
    m = len(masks)
    checks = [
        reduce(Column.__and__, (F.bit_count(differing.bitwiseAND(F.lit(_chain(s, length, masks)))) <= length * distance // m
                                for length in range(3, m + 1)))
        for s in range(m)
    ]
    return F.element_at(F.array(*checks), start + 1) if m > 1 else F.lit(False)


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most `distance` bits.

    `prints` has a column `fingerprint` of distinct values. Buckets of up to PAIRED_BUCKET
    members are paired. In larger ones each member lists its one-bit neighbours instead, and
    those that share a neighbour (or a chain of them) are linked to the smallest of them: the
    same components for a cost in proportion to the members. That holds for `distance` 2; for
    other distances all buckets are paired.
    """
    if distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    masks = ring_masks(distance)
    keys = F.explode(F.array(*[
        F.struct(F.lit(s).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_chain(s, 2, masks))).alias("key"))
        for s in range(len(masks))
    ]))
    keyed = prints.select("fingerprint", keys.alias("k")).select("fingerprint", "k.*")
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keyed.join(shared, ["start", "key"]), "buckets")
    paired = members.where(F.col("members") <= PAIRED_BUCKET) if distance == 2 else members
    left = paired.select("start", "key", F.col("fingerprint").alias("a"))
    right = paired.select("start", "key", F.col("fingerprint").alias("b"))
    links = left.join(right, ["start", "key"]).where(F.col("a") > F.col("b")).where(
        within_budgets(F.col("start"), F.col("a").bitwiseXOR(F.col("b")), distance)).select("a", "b")
    if distance != 2:
        return links.distinct()
    crowded = members.where(F.col("members") > PAIRED_BUCKET).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
    # At most 65 fingerprints lie within one bit of a neighbour, so each list is short.
    groups = near.groupBy("neighbour").agg(F.array_sort(F.collect_list("fingerprint")).alias("all")).where("size(all) > 1")
    return links.union(groups.select(F.explode("all").alias("a"), F.col("all")[0].alias("b")).where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, `fingerprint` (16 hexadecimal digits) and
    `component_id`, the smallest id in its group. Null and blank texts have fingerprint zero and
    group like any other; null ids stay and are never the smallest unless a group has no other.
    Repeated rows are kept. Equal fingerprints are joined as one before any comparison, so a
    large group of copies costs one fingerprint.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = stored(components(fingerprint_links(firsts, distance)), "roots")
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    smallest = linked.where("root is not null").groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(smallest, "root", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
