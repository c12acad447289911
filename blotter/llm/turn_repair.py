"""Repair of broken conversations by the cheapest edits.

A sound conversation is one system turn at most, then user and assistant in turn, with an answer at
the end. For every turn and every state of that pattern, the cost of the cheapest edits up to the end
is known from those of the turn after it. Of the arcs that keep to the least cost each node takes the
one whose edit has the least letter; no two arcs of a node share a letter, so this settles every tie.
Pointers over one, two, four and more edits follow, each from the one before taken twice, and lead to
every edit of all conversations at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from blotter.llm.stages import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: White space around and within turns, and the marks a whole turn ends with.
SPACE = " \t\n\u000b\f\r"
ENDS = ".!?"
_NEVER = 1 << 40
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_USER_FROM, _ASSISTANT_FROM = (0, 1, 3), (2,)
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)  # in ASCII order, after the end


def _followers(role: int) -> np.ndarray:
    """The state after a turn of system (0), user (1), assistant (2) or another role (3) in each state; -1 where it may not stand."""
    allowed = {0: {0: 1}, 1: dict.fromkeys(_USER_FROM, 2), 2: dict.fromkeys(_ASSISTANT_FROM, 3), 3: {}}[role]
    return np.array([allowed.get(s, -1) for s in range(4)])


_AFTER = np.stack([_followers(r) for r in range(4)])
_NEXT = np.maximum(_AFTER[1], _AFTER[2])  # the state after the user or assistant turn that fits


def cheapest_edits(sizes: np.ndarray, roles: np.ndarray, drop: np.ndarray, truncated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cheapest edits of conversations of `sizes` turns that lie one after the other.

    `roles` has 0 to 3 for system, user, assistant and others, `drop` says that a turn must go.
    Returns the cost of each conversation, how many edits it takes, and for all edits in order:
    letter (D, I, K or R in ASCII), turn, and the role that the turn has then (0 to 2).
    """
    ends = np.cumsum(sizes + 1) - 1  # each conversation has a node more than turns
    base = ends - sizes
    states = np.arange(4)
    cost = np.full((int(ends[-1]) + 1, 4), _NEVER)
    letter, target = np.zeros(cost.shape, np.int8), np.arange(cost.size).reshape(cost.shape)
    order = np.argsort(-sizes, kind="stable")
    first = np.cumsum(sizes) - sizes
    longest = int(sizes.max())
    active = np.searchsorted(-sizes[order], -np.arange(longest + 1), "right")  # conversations with so many turns at least
    for left in range(longest + 1):  # turns that follow, this one included
        of = order[:active[left]]
        node = ends[of] - left
        if left:
            turn = first[of] + sizes[of] - left
            after, more = cost[node + 1], TRUNCATED * truncated[turn][:, None]
            stay = _AFTER[roles[turn]]
            may = ~drop[turn][:, None]
            keep = np.where(may & (stay >= 0), np.take_along_axis(after, np.maximum(stay, 0), 1) + more, _NEVER)
            change = np.where(may, after[:, _NEXT] + more + REROLE, _NEVER)
            edits = np.stack([after + DELETE, np.full(keep.shape, _NEVER), keep, change])
            to = np.stack([np.broadcast_to(states, keep.shape), np.broadcast_to(_NEXT, keep.shape), np.maximum(stay, 0), np.broadcast_to(_NEXT, keep.shape)])
        else:
            edits = np.full((4, len(of), 4), _NEVER)
            to = np.broadcast_to(_NEXT, edits.shape)
        low = edits.min(0) if left else np.broadcast_to(np.array([0, _NEVER, _NEVER, 0]), (len(of), 4))
        for _ in range(2):  # an inserted answer may follow an inserted question
            low = np.minimum(low, low[:, _NEXT] + INSERT)
        edits[1] = low[:, _NEXT] + INSERT
        least = edits == low
        pick = np.argmax(least, 0)
        found = least.any(0)
        cost[node] = low
        letter[node] = np.where(found, pick + 1, 0)
        goes = node[:, None] + (pick != 1)
        target[node] = np.where(found, goes * 4 + np.take_along_axis(to, pick[None], 0)[0], target[node])
    letter, jump = letter.ravel(), target.ravel()
    jumps, length = [jump], (letter > 0).astype(np.int64)
    starts = base * 4
    while letter[jumps[-1][starts]].any():
        length = length + length[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    counts = length[starts]
    number = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    node = np.repeat(starts, counts)
    for i, ahead in enumerate(jumps):
        node = np.where(number >> i & 1, ahead[node], node)
    turn = node // 4 - np.repeat(np.arange(len(sizes)), counts)
    became = np.array([0, 0, 1, 2])[jump[node] % 4]
    return cost[base, 0], counts, _LETTERS[letter[node]], turn, became


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read turns (conversation, turn, role, key, blank, truncated) in order; give a row for each conversation and each turn that it has then."""
    held = None
    for batch in _and_none(batches):
        if batch is not None:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
        elif held:
            table = held
        else:
            return
        names = table.column("conversation").combine_chunks()
        codes = names.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new = np.r_[True, codes[1:] != codes[:-1]]
        if batch is not None:
            split = int(np.flatnonzero(new)[-1])
            held, table = table.slice(split), table.slice(0, split)
            if not split:
                continue
            new = new[:split]
        yield _repair_whole(table, np.flatnonzero(new))


def _and_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _repair_whole(table: pa.Table, begins: np.ndarray) -> pa.RecordBatch:
    turn = table.column("turn").to_numpy().astype(float)
    role, key, blank, truncated = (table.column(c).to_numpy() for c in ("role", "key", "blank", "truncated"))
    sizes = np.diff(begins, append=len(role))
    of = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((np.arange(len(key)), key, of))
    again = np.zeros(len(key), bool)
    again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    again &= ~blank
    truncated = truncated & ~blank & ~again
    follows = np.r_[False, of[1:] == of[:-1]]
    before = np.r_[3, role[:-1]]
    illegal = follows & ~(((before == 0) | (before == 2)) & (role == 1) | (before == 1) & (role == 2))
    known = ~np.isnan(turn)
    different = known & ~(follows & (turn == np.r_[np.nan, turn[:-1]]))
    low = np.minimum.reduceat(np.where(known, turn, np.inf), begins)
    high = np.maximum.reduceat(np.where(known, turn, -np.inf), begins)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), begins)

    gaps = np.where(total(known) > 0, high - low + 1 - total(different), 0).astype(np.int64)
    cost, counts, letter, at, became = cheapest_edits(sizes, role, blank | again, truncated)
    cuts = np.r_[0, np.cumsum(counts)]
    audits = pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(letter.tobytes())])
    stays = letter != ord("D")
    conversation = table.column("conversation").combine_chunks()
    own = np.repeat(np.arange(len(sizes)), counts)[stays]
    place = (np.arange(len(letter)) - np.repeat(cuts[:-1], counts))[stays]
    letter, at, became = letter[stays], at[stays], became[stays]
    inserted = letter == ord("I")
    n, m = len(sizes), len(own)
    new_role = pa.DictionaryArray.from_arrays(pa.array(became, mask=letter == ord("K")), ["system", "user", "assistant"]).cast(pa.string())
    columns = [
        pa.concat_arrays([conversation.take(pa.array(begins)), conversation.take(pa.array(begins[own]))]),
        *(pa.concat_arrays([pa.array(x), pa.nulls(m, pa.int64())]) for x in (gaps, total(blank), total(again), total(truncated), total(illegal), cost)),
        pa.concat_arrays([audits, pa.nulls(m, pa.string())]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(place)]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(key[np.minimum(at, len(key) - 1)], mask=inserted)]),
        pa.concat_arrays([pa.nulls(n, pa.string()), new_role])]
    return pa.RecordBatch.from_arrays(columns, names=["conversation", *REPORT, "place", "key", "new_role"])


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in `turns` (conversation, turn, role, text): a report and the repaired turns.

    Each turn's first fault counts: blank text, role and text that came before, or an end other than
    ENDS. The edits are Keep, Rerole to user or assistant, Delete (which blank and repeated turns
    need) and Insert of an empty turn; of equally cheap ones those with the ASCII-least letters are taken.
    The report has one row per conversation: `gaps` (missing turn numbers), `blank`, `duplicate`,
    `truncated`, `illegal` (neighbours that may not follow each other), `cost` and `audit` (the
    letters of all edits). The repaired turns are (conversation, place, role, text).

    Turns are ordered by number, null first, then by role and by a hash of role and text. A null role or text
    counts as one space, null is a conversation of its own, and other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    ending = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = turns.select("conversation", "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Texts stay behind: a conversation passes a task as a few numbers for each turn.
    ordered = turns.select(
        "conversation", F.col("turn").cast("bigint").alias("turn"), code.alias("role"), role.alias("name"), F.xxhash64(role, text).alias("key"),
        (ending == "").alias("blank"), (~ending.isin(*ENDS)).alias("truncated")).repartition(parts, "conversation").sortWithinPartitions(
        "conversation", "turn", "name", "key").drop("name")
    kind = turns.schema["conversation"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in REPORT[:-1])
    found = stored(ordered.mapInArrow(_repair, f"conversation {kind}, {numbers}, audit string, place bigint, key bigint, new_role string"), "repairs")
    report = found.where("place is null").select("conversation", *REPORT)
    texts = rows.groupBy("conversation", "key").agg(F.first("role").alias("role"), F.first("text").alias("text")).withColumnRenamed("conversation", "of")
    repaired = found.where("place is not null").join(texts, [F.col("conversation").eqNullSafe(F.col("of")), found.key == texts.key], "left").select(
        "conversation", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines in order of `place`: rows (conversation, sha256).

    A task reads the sorted turns one after the other and holds none of them, however long a conversation is.
    """
    line: Column = F.encode(F.concat("role", F.lit(":"), "text"), "UTF-8")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.select("conversation", "place", line.alias("line")).repartition(parts, "conversation").sortWithinPartitions(
        "conversation", "place").drop("place")
    kind = turns.schema["conversation"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in _and_none(batches):
            names, digests = [], []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1)) if batch else [(None, None)]:
                if digest and batch and name == last:
                    digest.update(b"\n")
                else:
                    if digest:
                        names.append(last)
                        digests.append(digest.hexdigest())
                    last, digest = name, hashlib.sha256()
                digest.update(line.as_buffer() if line else b"")
            yield pa.RecordBatch.from_arrays([pa.array(names, to_arrow_type(kind)), pa.array(digests, pa.string())], names=["conversation", "sha256"])

    return ordered.mapInArrow(run, f"conversation {kind.simpleString()}, sha256 string")
