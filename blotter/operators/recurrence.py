"""Which rows recur, told by hashes, so that rows which occur once need not cross a shuffle.

Comparing whole rows moves every row of a table, although few recur. These steps move a hash of each
row instead, gather the hashes in question in a bitmap of bounded size, and mark the rows
that may have one of them. A mark may be wrong, but none is missing: marked rows are then compared
as a whole, and the others are settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2 ** (LINE_BITS + 10) places, 16 MB, in lines of WORDS words with 64 places each.
LINE_BITS = 17
WORDS = 16


def row_hash(columns: list[str], salt: int = 0) -> Column:
    """A 64-bit hash of some columns, in which a null counts by its place. Other salts give independent hashes."""
    return F.xxhash64(F.lit(salt), *[x for c in columns for x in (F.isnull(c), F.col(c))])


def _place(hashed: str) -> tuple[Column, Column, Column]:
    line, word, bit = (F.shiftrightunsigned(hashed, 64 - LINE_BITS - n) for n in (0, 4, 10))
    return line, word.bitwiseAND(WORDS - 1).cast("int"), bit.bitwiseAND(63).cast("int")


def mark_known(rows: DataFrame, hashed: Column, known: DataFrame) -> DataFrame:
    """Add `_known` to `rows`: true wherever `hashed` is in the column `hash` of `known`, and for few other rows."""
    line, word, bit = _place("hash")
    places = known.select(line.alias("_line"), word.alias("_word"), bit.alias("_bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == i, F.expr("shiftleft(1L, _bit)"))), F.lit(0).cast("bigint")) for i in range(WORDS)]
    bitmap = places.groupBy("_line").agg(F.array(*words).alias("_words"))
    line, word, bit = _place("_hash")
    found = rows.withColumn("_hash", hashed).withColumn("_line", line).join(F.broadcast(bitmap), "_line", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False)).alias("_known"))


def split_recurring(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may equal another one in `columns`, and those that certainly equal none."""
    hashed = row_hash(columns)
    marked = mark_known(rows, hashed, rows.groupBy(hashed.alias("hash")).count().where("count > 1"))
    return marked.where("_known").drop("_known"), marked.where("not _known").drop("_known")
