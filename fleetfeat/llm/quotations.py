"""Conversations from messages that quote each other.

Quoted lines begin with one ``>`` for each level.  What a message quotes at the
first level was written by the message it answers.  Quotes may be trimmed or come
from several messages, so the whole quote, its paragraphs and its lines are hashed
and joined to those of the messages' own texts; the message that wrote most of the
quote is the answered one.  If none wrote any of it, the next deeper level decides.
The links give each message its place in a conversation, which is returned in reply
order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfeat.llm.common import materialise, text_of

#: Ids that are looked through together for the latest posting of a passage.
SPAN = 1 << 26


def quote_levels(text: Column) -> Column:
    """The lines of a text as (level, body); the level is the number of quote marks."""
    def parsed(line):
        marks = F.regexp_extract(line, r"^\s{0,3}((?:>\s?)+)", 1)
        body = F.regexp_replace(line, r"^\s{0,3}(?:>\s?)+", "")
        return F.struct(F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"), body.alias("body"))
    return F.transform(F.split(text, r"\r?\n"), parsed)


def _at_level(lines: Column, level: Column | int) -> Column:
    """The text at one level; lines of other levels leave empty ones."""
    return F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["body"]).otherwise("")), "\n")


def _own(lines: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda line: line["level"] == 0), lambda line: line["body"]), "\n")


def _passages(text: Column, level: Column) -> Column:
    """(level, letters, hash) of a text, its paragraphs and its lines, each once.  Only
    letters and digits count, in lower case; passages without any are left out."""
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    plain = F.array_distinct(F.transform(parts, lambda part: F.trim(F.lower(F.regexp_replace(part, r"[^\p{L}\p{N}]+", " ")))))
    return F.transform(F.filter(plain, lambda part: part != ""), lambda part: F.struct(
        level.alias("level"), F.length(part).alias("letters"),
        F.struct(F.xxhash64(part).alias("a"), F.xxhash64(F.lit(1), part).alias("b")).alias("passage")))


def _answered(messages: DataFrame) -> DataFrame:
    """(id, parent): the earlier message that wrote most of what ``id`` quotes.  A
    passage counts for the latest message that has it.

    Postings and quotes of a passage are ordered together inside spans of ids; a
    span without an earlier posting takes the last one of the spans before.  So a
    passage that very many messages share is never sorted as a whole.
    """
    span = F.floor(F.col("id") / SPAN)
    posted = messages.select("id", F.explode("own").alias("own")).select(
        "own.passage", "id", span.alias("span"), F.col("id").alias("posting"), F.lit(0).alias("level"), F.lit(0).alias("letters"))
    quoted = messages.select("id", F.explode("quotes").alias("quote")).select(
        "quote.passage", "id", span.alias("span"), F.lit(None).cast("long").alias("posting"), "quote.level", "quote.letters")
    before = Window.partitionBy("passage", "span").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = posted.union(quoted).select("passage", "span", "id", "level", "letters", "posting", F.max("posting").over(before).alias("near")).where("posting is null")
    last = posted.groupBy("passage", "span").agg(F.max("posting").alias("last"))
    wanted = near.where("near is null").select("passage", "span").distinct()
    spans = Window.partitionBy("passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.join(wanted, ["passage", "span"], "full").select("passage", "span", F.max("last").over(spans).alias("carried")))
    found = (near.join(carried, ["passage", "span"], "left").withColumn("parent", F.coalesce("near", "carried"))
             .where("parent is not null").groupBy("id", "level", "parent").agg(F.sum("letters").alias("letters")))
    return found.groupBy("id").agg(F.max_by("parent", F.struct(-F.col("level"), "letters", "parent")).alias("parent"))


def _placed(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """(id, parent, root, depth), by doubling: each pass replaces a message's known
    ancestor by that ancestor's own, so long chains take few passes, and messages
    that have reached their conversation's first one take no further part."""
    known = materialise(messages.select("id").join(parents, "id", "left")
                        .select("id", "parent", F.coalesce("parent", "id").alias("root"),
                                F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("long").alias("depth")), "replies")
    settled, moving = known.where("depth = 0"), known.where("depth > 0")
    while True:
        known = settled.union(moving)
        above = known.where("depth > 0").select(F.col("id").alias("root"), F.col("root").alias("top"), F.col("depth").alias("more"))
        step = materialise(moving.join(above, "root", "left")
                           .select("id", "parent", F.coalesce("top", "root").alias("root"),
                                   (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                   F.col("top").isNotNull().alias("moved")), "replies")
        settled = settled.union(step.where("not moved").drop("moved"))
        moving = step.where("moved").drop("moved")
        if moving.isEmpty():
            return settled


def conversations_from_quotes(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """``messages`` without quotes, with ``conversation_id``, ``depth`` and
    ``parent_id``, sorted in reply order.

    Ids are whole numbers that grow in the order of posting; of rows that repeat an
    id, all get the same place.  The conversation is named by its first message.
    ``depth`` counts the answers from there, so ordering by depth and id puts every
    message after the one it answers.  A message that quotes nothing, or nothing
    that an earlier message wrote, begins a conversation, and so does one with a
    null id, whose conversation is null.  A null text reads as empty.  Columns with
    the names of the new ones are replaced.
    """
    new = ("conversation_id", "depth", "parent_id")
    lines = quote_levels(text_of(messages, text_column))
    parsed = messages.select(F.struct(*[messages[f"`{c}`"] for c in messages.columns]).alias("message"),
                             messages[f"`{id_column}`"].cast("long").alias("id"), lines.alias("lines"))
    parsed = parsed.select("message", "id", F.trim(_own(F.col("lines")), F.lit(" \n\t\r")).alias("own_text"), "lines")
    depths = F.filter(F.array_distinct(F.col("lines.level")), lambda level: level > 0)
    quotes = F.flatten(F.transform(depths, lambda level: _passages(_at_level(F.col("lines"), level), level)))
    linked = materialise(parsed.where("id is not null").select("id", _passages(F.col("own_text"), F.lit(0)).alias("own"),
                                                               quotes.alias("quotes")), "passages")
    parents = _answered(linked)
    places = _placed(linked.select("id").distinct(), parents)
    placed = parsed.join(places.withColumnRenamed("id", "place_id"), F.col("id") == F.col("place_id"), "left")
    kept = [(F.col("own_text") if c == text_column else F.col("message").getField(c)).alias(c)
            for c in messages.columns if c.lower() not in new]
    return (placed.select(*kept, F.col("root").alias(new[0]), F.coalesce("depth", F.lit(0)).alias(new[1]), F.col("parent").alias(new[2]))
            .orderBy(new[0], new[1], id_column))
