"""Conversations from messages that quote each other.

Quoted lines begin with `>`, once for each level. Without its first level, a quoted passage is
what an earlier message says, quotes included, and so on for each further level. So the passages of
all levels and their paragraphs are normalised, hashed and joined to the messages or paragraphs with
the same hash, and these links order the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.stages import stored

#: A run of quoted lines.
QUOTE = r"(?m)(?:^[ \t]*>[^\n]*(?:\n|\z))++"


def passage_hash(text: Column) -> Column:
    """A hash of a passage without regard to case and white space; null for a blank one."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def own_words(text: Column) -> Column:
    """A message without its quoted lines and the line that announces them."""
    text = F.regexp_replace(text, r"(?m)^[^\n>]*\b(?:wrote|schrieb|écrit|escribió) ?:[ \t]*\n(?=[ \t]*>)", "")
    return F.trim(F.regexp_replace(F.regexp_replace(text, QUOTE, ""), r"^\s+|\s+$", ""))


def line_depths(text: Column) -> Column:
    """The levels of quoting that the quoted lines of a message have, each once."""
    marks = F.regexp_extract_all(text, F.lit(r"(?m)^((?:[ \t]*+>)++)"), F.lit(1))
    return F.array_distinct(F.transform(marks, lambda m: F.length(F.translate(m, " \t", ""))))


def quote_depth(text: Column) -> Column:
    """The deepest level of quoting in a message."""
    return F.coalesce(F.array_max(line_depths(text)), F.lit(0))


def quoted_passages(text: Column) -> Column:
    """All quotes in a message as an array of (level, said): what stands at least so deep, without the marks up to that level.

    Between the level of one line and that of the next deeper one, all levels quote the same lines. Of
    these only the first and the last are taken, so a line with thousands of marks costs no more than any other.
    """
    def at(level: Column) -> Column:
        marks = F.concat(F.lit(r"(?m)(?:^(?:[ \t]*+>){"), level.cast("string"), F.lit(r"}+[^\n]*(?:\n|\z))++"))
        cut = F.concat(F.lit(r"(?m)^(?:[ \t]*+>){"), level.cast("string"), F.lit("}+ ?"))
        return F.transform(F.regexp_extract_all(text, marks, F.lit(0)), lambda q: F.struct(
            level.alias("level"), F.regexp_replace(q, cut, F.lit("")).alias("said")))

    depths = line_depths(text)
    return F.flatten(F.transform(F.array_distinct(F.concat(F.array(F.lit(1)), depths, F.transform(depths, lambda d: d + 1))), at))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Find the message that each reply answers: rows (scope, id, parent) for replies whose quote is known.

    `messages` has `scope`, within which messages quote each other, `id` and `text`. The shallowest
    level with a known quote counts, and in it the longest passage. Of equally long ones a quote of a
    whole message comes first, then one of all its own words, as when older quotes were cut off,
    then one of a paragraph, and then the smallest id. A null scope is one scope; a message never
    answers itself.
    """
    text = F.col("text")
    keys = F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("part"), passage_hash(text).alias("hash")),
                F.struct(F.lit(1).alias("part"), passage_hash(own_words(text)).alias("hash"))),
        F.transform(F.split(own_words(text), r"\n[ \t]*\n"), lambda p: F.struct(F.lit(2).alias("part"), passage_hash(p).alias("hash")))))
    originals = messages.select("scope", "id", keys.alias("key")).where("key.hash is not null").groupBy(
        "scope", F.col("key.hash").alias("hash")).agg(F.min(F.struct("key.part", "id")).alias("original"))
    said = messages.select(F.col("scope").alias("in_scope"), F.col("id").alias("reply"), F.explode(quoted_passages(text)).alias("quote")).select(
        "in_scope", "reply", "quote.*").withColumn("own", own_words(F.col("said")))
    passages = F.array_distinct(F.concat(F.array("said", "own"), F.split("own", r"\n[ \t]*\n")))
    quoted = said.select("in_scope", "reply", "level", F.explode(passages).alias("passage")).select(
        "in_scope", "reply", "level", F.length(F.regexp_replace("passage", r"\s+", "")).alias("size"),
        passage_hash(F.col("passage")).alias("quote")).where("quote is not null")
    found = quoted.join(originals, F.col("in_scope").eqNullSafe(F.col("scope")) & (F.col("quote") == F.col("hash")))
    return found.where(F.col("original.id") != F.col("reply")).groupBy("scope", F.col("reply").alias("id")).agg(
        F.min(F.struct("level", -F.col("size"), "original"))["original"]["id"].alias("parent"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Order messages by who answers whom, without the quotes.

    Returns every row of `messages` (scope, id, text) once: `conversation`, the id of its first
    message, `depth`, the answers between that and this one, `parent`, `quote_levels` and the
    message's own `text`. Sorted by depth and id, a conversation has each message after the one
    it answers. Messages without a known quote begin a conversation; null text is empty. Rows of
    equal scope and id share their place.

    The way to the first message doubles in length with each step, for those messages that have not
    reached it. Messages that say the same can seem to answer each other in a circle; the one with
    the smallest id then begins the conversation.
    """
    links = stored(link_quotes(messages), "links")

    def first_steps() -> DataFrame:
        return links.select("scope", "id", F.col("parent").alias("up"), F.lit(1).alias("depth"), F.lit(True).alias("open"),
                            F.col("parent").alias("least"))

    ways = first_steps()
    while True:
        above = ways.select(F.col("scope").alias("s"), F.col("id").alias("i"), F.col("up").alias("next"), F.col("depth").alias("more"),
                             F.col("least").alias("lower"))
        longer = ways.where("open").join(above, F.col("scope").eqNullSafe(F.col("s")) & (F.col("up") == F.col("i")), "left").select(
            "scope", "id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("more").isNotNull().alias("open"), F.least("least", "lower").alias("least"))
        ways = stored(longer.union(ways.where("not open")), "ways")
        if ways.where("open").isEmpty():
            break
        circles = ways.where("open and id = least").select(F.col("scope").alias("s"), F.col("id").alias("i"))  # came back to itself
        if not circles.isEmpty():
            links = stored(links.join(circles, F.col("scope").eqNullSafe(F.col("s")) & (F.col("id") == F.col("i")), "left_anti"), "links")
            ways = first_steps()
    placed = links.select(F.col("scope").alias("s"), F.col("id").alias("i"), "parent").join(
        ways.select(F.col("scope").alias("s2"), F.col("id").alias("i2"), "up", "depth"),
        F.col("s").eqNullSafe(F.col("s2")) & (F.col("i") == F.col("i2"))).select("s", "i", "parent", "up", "depth")
    text = F.coalesce("text", F.lit(""))
    return messages.select("scope", "id", text.alias("text")).join(
        placed, F.col("scope").eqNullSafe(F.col("s")) & (F.col("id") == F.col("i")), "left").select(
        "scope", "id", F.coalesce("up", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "parent",
        quote_depth(F.col("text")).alias("quote_levels"), own_words(F.col("text")).alias("text"))
