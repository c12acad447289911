"""Text that repeats byte for byte anywhere in a corpus, found by prefix-free parsing.

A rolling hash puts triggers into every text, at least one into any `length` bytes, and always the
same ones into the same bytes. The triggers cut the texts into phrases. Each phrase here carries the
bytes that all strings of `length` bytes beginning in it need, so its fingerprint also orders the
parse that follows it. Sorting the parse by trigger and fingerprint finds phrases that repeat as a
whole, one row for each phrase and not for each byte. What is left, the dictionary of different
phrases that share a trigger, is small where text repeats much: its suffixes are sorted by their
bytes, and suffixes that agree in `length` bytes are neighbours. Both orders together give every
string's first place in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.stages import stored
from blotter.llm.words import byte_slices, mix
from blotter.sources.tables import read_table

#: Bytes of a trigger. Of two triggers that are too close to tell strings apart, the one with the smaller hash counts.
TRIGGER = 28
#: Bytes hashed in one step, so that the arrays stay in the processor's cache.
STEP = 1 << 17
#: Phrases with one trigger whose suffixes are sorted together; those of further packs are compared by fingerprint.
PACK = 2_000
#: Largest length; the distance from a string's start to its trigger takes seven bits.
MOST_BYTES = 150
_WHOLE = 127  # marks a row that is a range of repeated starts already
_MULTIPLIER = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    values = np.full(STEP + 2 * MOST_BYTES, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


_UP, _DOWN = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 2**64))


def place(tag: np.ndarray, start: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Pack a text's 24-bit tag, a start and how many further starts follow into one integer that sorts alike."""
    return (tag << 39) | (start << 7) | more


def phrases(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of texts that lie one after the other in `data`: (text, first start, further starts, trigger, fingerprint).

    A start is a byte with which a string of `length` bytes within its text begins. Its trigger is
    the place with the smallest hash in that string, the first of equal ones, and neighbouring
    starts with the same trigger are one phrase.
    """
    reach = length - TRIGGER + 1
    valid = np.ones(len(data), bool)
    sizes = np.diff(ends, prepend=0)
    short = np.minimum(sizes, length - 1)
    stops = np.cumsum(short)
    valid[np.repeat(ends - stops, short) + np.arange(stops[-1] if len(stops) else 0)] = False
    found = []
    for begin in range(0, len(data) - length + 1, STEP):
        part = data[begin:begin + STEP + length - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTERS[part] * _UP[:len(part)], out=total[1:])
        low = mix((total[TRIGGER:] - total[:-TRIGGER]) * _DOWN[:len(total) - TRIGGER]) & ~np.uint64(127)
        span = 1
        while span < reach:
            step = min(span, reach - span)
            low = np.minimum(low[:-step], low[step:] + np.uint64(step))
            span += step
        at = np.flatnonzero(valid[begin:begin + len(low)])
        if not len(at):
            continue
        low = low[at]
        trigger = at + (low & np.uint64(127)).astype(np.int64)
        new = np.r_[True, (np.diff(trigger) != 0) | (np.diff(at) != 1)]
        first, last = at[new], at[np.r_[new[1:], True]]
        print_ = mix((total[last + length] - total[first]) * _DOWN[first] + (last - first).astype(np.uint64))
        found.append((np.searchsorted(ends, begin + first, "right"), begin + first, last - first, low[new] & ~np.uint64(127), print_))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    return tuple(map(np.concatenate, zip(*found)))


def _parse(texts: DataFrame, length: int) -> DataFrame:
    """The parse: rows (trigger, print, doc, at), and once for each run of starts that repeat within a slice, its end as `print`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            done = 0
            for part in byte_slices(batch.column(2)):
                ends = np.cumsum([len(t) for t in part])
                of, start, more, trigger, prints = phrases(np.frombuffer(b"".join(part), np.uint8), ends, length)
                start = start - np.r_[0, ends][of]
                docs, at = ids[done + of], place(tags[done + of], start, more)
                done += len(part)
                # Of equal phrases in the slice the first goes on; the others repeat it, wherever it stands.
                order = np.lexsort((at, docs, prints, trigger))
                docs, at, trigger, prints = docs[order], at[order], trigger[order], prints[order]
                new = np.r_[True, (trigger[1:] != trigger[:-1]) | (prints[1:] != prints[:-1])][:len(at)]
                lead = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                again = (docs != docs[lead]) | (at != at[lead])
                rows = [trigger[new].view(np.int64), prints[new].view(np.int64), docs[new], at[new]]
                own, place_, more = docs[again], at[again] & ~np.int64(127), at[again] & 127
                order = np.lexsort((place_, own))
                own, first = own[order], place_[order]
                last = first + (more[order] << 7)
                new = np.r_[True, (own[1:] != own[:-1]) | (first[1:] > last[:-1] + 128)][:len(own)]
                stop = np.r_[new[1:], True][:len(own)]
                rows = [np.concatenate(x) for x in zip(rows, [mix(first[new].view(np.uint64)).view(np.int64), last[stop], own[new], first[new] | _WHOLE])]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), names=["trigger", "print", "doc", "at"])

    return texts.mapInArrow(run, "trigger bigint, print bigint, doc bigint, at bigint")


def _compare_phrases(size: int):
    """Read the parse sorted by trigger and fingerprint: say which phrases repeat, and list different ones with one trigger.

    Rows (doc, at, last, trigger, pack, wide): a null trigger marks a range of repeated starts from
    `at` to `last`. Others are dictionary phrases; `wide` says that their trigger has several packs.
    """

    def out(doc, at, last, trigger=None, pack=None, wide=None) -> pa.RecordBatch:
        empty = pa.nulls(len(doc), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(at), pa.array(last), empty if trigger is None else pa.array(trigger),
             empty if pack is None else pa.array(pack), pa.nulls(len(doc), pa.bool_()) if wide is None else pa.array(wide)],
            names=["doc", "at", "last", "trigger", "pack", "wide"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)  # trigger, doc, at of the last trigger's phrases, until it is known how many follow
        passed, before = 0, None  # how many phrases of the last trigger went out, and the last row's phrase
        for batch in batches:
            if not len(batch):
                continue
            trigger, prints, doc, at = (batch.column(i).to_numpy() for i in range(4))
            whole = at & 127 == _WHOLE
            if whole.any():
                yield out(doc[whole], at[whole] & ~np.int64(127), prints[whole])
                trigger, prints, doc, at = (x[~whole] for x in (trigger, prints, doc, at))
                if not len(at):
                    continue
            if before is None:
                before = trigger[0] - 1, 0, 0, 0
            change = np.r_[(trigger[0], prints[0]) != before[:2], (trigger[1:] != trigger[:-1]) | (prints[1:] != prints[:-1])]
            lead = np.maximum.accumulate(np.where(change, np.arange(len(at)), -1))
            first_doc, first_at = np.where(lead < 0, before[2], doc[lead]), np.where(lead < 0, before[3], at[lead])
            before = trigger[-1], prints[-1], first_doc[-1], first_at[-1]
            again = (doc != first_doc) | (at != first_at)
            start = at[again] & ~np.int64(127)
            yield out(doc[again], start, start + ((at[again] & 127) << 7))
            if len(held) and held[0, 0] != trigger[0] or passed and not len(held) and going != trigger[0]:
                if len(held) > 1:
                    yield out(held[:, 1], held[:, 2], held[:, 2], held[:, 0], np.zeros(len(held), np.int64), np.zeros(len(held), bool))
                held, passed = held[:0], 0
            rows = np.concatenate([held, np.stack([trigger[change], doc[change], at[change]], axis=1)])
            going = trigger[-1]
            if not len(rows):
                continue
            edge = np.r_[True, np.diff(rows[:, 0]) != 0]
            number = np.cumsum(edge) - 1
            sizes, begins = np.bincount(number), np.flatnonzero(edge)
            sizes[0] += passed
            index = np.arange(len(rows)) - begins[number] + np.where(number == 0, passed, 0)
            wide = sizes[number] > size
            last = (rows[:, 0] == going) & ~wide
            kept = (sizes[number] > 1) & ~last
            yield out(rows[kept, 1], rows[kept, 2], rows[kept, 2], rows[kept, 0], index[kept] // size, wide[kept])
            held = rows[last]
            passed = int(sizes[-1]) if rows[-1, 0] == going and wide[-1] else 0
        if len(held) > 1:
            yield out(held[:, 1], held[:, 2], held[:, 2], held[:, 0], np.zeros(len(held), np.int64), np.zeros(len(held), bool))

    return run


def _sort_suffixes(length: int):
    """Sort the suffixes of dictionary phrases (trigger, pack, doc, at, wide, data) by their first `length` bytes.

    Rows (name, doc, first, last): ranges of starts whose string stands earlier among the phrases
    sorted together, and for triggers with several packs the first of each string under its name.
    """

    def look(table: pa.Table) -> pa.RecordBatch:
        doc, at, wide = (table.column(c).to_numpy() for c in ("doc", "at", "wide"))
        order = np.lexsort((at, doc))
        parts = table.column("data").take(pa.array(order)).to_pylist()
        doc, at, wide = doc[order], at[order], wide[order]
        sizes = np.array([len(p) for p in parts])
        starts = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(parts)), starts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(parts), np.uint8), length)
        strings = np.ascontiguousarray(windows[begin[row] + step]).view(f"S{length}").ravel()
        suffixes = np.argsort(strings, kind="stable")
        ordered = strings[suffixes]
        again = np.zeros(len(row), bool)
        again[suffixes[1:]] = ordered[1:] == ordered[:-1]
        where = (at[row] & ~np.int64(127)) + (step << 7)
        new = again & np.r_[True, ~again[:-1] | (row[1:] != row[:-1])]
        stop = again & np.r_[~again[1:] | (row[1:] != row[:-1]), True]
        name = pa.nulls(int(new.sum()), pa.int64())
        asked = wide[row] & ~again
        if asked.any():
            total = np.zeros(int(asked.sum()), np.uint64)
            for column in windows[begin[row[asked]] + step[asked]].T:
                total = total * np.uint64(_MULTIPLIER) + _LETTERS[column]
            name = pa.concat_arrays([name, pa.array(mix(total).view(np.int64))])
        own = row[asked]
        return pa.RecordBatch.from_arrays(
            [name, pa.array(np.r_[doc[row[new]], doc[own]]), pa.array(np.r_[where[new], where[asked]]), pa.array(np.r_[where[stop], where[asked]])],
            names=["name", "doc", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            trigger, pack = (table.column(c).to_numpy() for c in ("trigger", "pack"))
            split = int(np.argmax((trigger == trigger[-1]) & (pack == pack[-1])))
            if split:
                yield look(table.slice(0, split))
            held = table.slice(split).combine_chunks()
        if held:
            yield look(held)

    return run


def _without(length: int):
    """Merge the ranges of starts of each text and cut the bytes they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                data, spans = data.as_py(), []
                for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + length)
                    else:
                        spans.append([first, last + length])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(d) for d in kept], pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                names=["doc_id", "n_kept", "kept", "removed"])

    return run


def without_repeats(docs: DataFrame, length: int = 100, pack: int = PACK) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts earlier in the corpus.

    `docs` has (doc_id bigint, text string). Earlier means in a document with a smaller id, or in the
    same one further ahead; strings do not cross documents and may overlap. Returns one row per row:
    `doc_id`, `n_kept`, `kept` (the other bytes of the UTF-8 text) and `removed` (start and end of
    each maximal run that was cut). A null text counts as empty, a null id comes before all others,
    equal rows count as one document, and rows with one id but different texts follow each other in
    a fixed order. `length` may be from TRIGGER + 1 to MOST_BYTES;
    `pack` bounds the phrases that one task holds at a time and changes no result.
    """
    if not TRIGGER < length <= MOST_BYTES:
        raise ValueError(f"length must be from {TRIGGER + 1} to {MOST_BYTES}")
    tag = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFF))
    own: Column = F.coalesce("doc_id", F.lit(-2**63))
    texts = docs.select(own.alias("doc"), tag.alias("tag"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parse = _parse(texts, length).repartition(parts, "trigger").sortWithinPartitions("trigger", "print", "doc", "at")
    found = stored(parse.mapInArrow(_compare_phrases(pack), "doc bigint, at bigint, last bigint, trigger bigint, pack bigint, wide boolean"), "phrases")

    def tag_of(c: str) -> Column:
        return F.shiftright(c, 39)

    def start_of(c: str) -> Column:
        return F.shiftright(c, 7).bitwiseAND(F.lit(0xFFFFFFFF))

    listed = found.where("trigger is not null").withColumn("tag", tag_of("at"))
    cut = F.substring("data", (start_of("at") + 1).cast("int"), (F.col("at").bitwiseAND(F.lit(127)) + length).cast("int"))
    dictionary = listed.join(texts, ["doc", "tag"]).select("trigger", "pack", "doc", "at", "wide", cut.alias("data"))
    ranges = dictionary.repartition(parts, "trigger", "pack").sortWithinPartitions("trigger", "pack").mapInArrow(
        _sort_suffixes(length), "name bigint, doc bigint, first bigint, last bigint")
    # A string's first place among all packs; a range that repeats for certain is alone under its place.
    order = Window.partitionBy("name", F.when(F.col("name").isNull(), F.struct("doc", "first"))).orderBy("doc", "first")
    ranges = ranges.withColumn("_n", F.row_number().over(order)).where("name is null or _n > 1").select("doc", "first", "last")
    ranges = ranges.union(found.where("trigger is null").select("doc", "at", "last"))
    ranges = ranges.groupBy("doc", tag_of("first").alias("tag")).agg(
        F.collect_list(F.struct(start_of("first").alias("first"), start_of("last").alias("last"))).alias("ranges"))
    cut_texts = texts.join(ranges, ["doc", "tag"], "left").select(
        F.when(F.col("doc") != F.lit(-2**63), F.col("doc")).alias("doc_id"), "data", "ranges")
    return cut_texts.mapInArrow(_without(length), "doc_id bigint, n_kept bigint, kept binary, removed array<struct<start: bigint, end: bigint>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the bytes that repeat earlier text, as a digest and counts."""
    found = without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", (F.col("n_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
