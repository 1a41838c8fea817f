"""Build conversations from messages that quote each other.

Quoted lines start with one ``>`` per level. What a message says itself is
level 0, what it answers is level 1, and so on. A quotation may be trimmed, or
stand in pieces between the answers, so it is compared by passages: all of a
level, its paragraphs and its lines. A message's parent is the earlier one that
holds most of what it quotes. Only hashes of the normalised passages are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm import common

MARKS = r"^\s*((?:>\s?)*)"


def level(line: Column) -> Column:
    """Number of quotation marks that a line starts with."""
    return F.char_length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def said_at(lines: Column, depth: int) -> Column:
    """What a message holds at one level, in lower case; lines of other levels are left empty."""
    return F.lower(F.array_join(F.transform(lines, lambda x: F.when(level(x) == depth, F.regexp_replace(x, MARKS, "")).otherwise("")), "\n"))


def plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def passages(said: Column, context: Column) -> Column:
    """The distinct passages of a level: all of it, each paragraph or run of lines, and each line.

    Gives their hashes, alone and together with the ``context`` they answer, and their lengths.
    """
    parts = F.concat(F.array(said), F.split(said, r"\n\s*\n"), F.split(said, "\n"))
    distinct = F.array_distinct(F.filter(F.transform(parts, plain), lambda x: x != ""))
    return F.transform(distinct, lambda x: F.struct(
        F.xxhash64(x).alias("alone"), F.xxhash64(x, context).alias("answering"), F.char_length(x).alias("size")
    ))


def nearest_earlier(places: DataFrame) -> DataFrame:
    """The rows of ``places`` that ask, with ``found``, the largest smaller id of a row that has the same ``key`` and does not ask.

    ``places`` holds ``key, message_id, span, asks`` and other columns, where
    ``span`` numbers ranges of rising ids. Each range of a key is searched by
    itself, starting from the last id that the ranges before it hold, so a
    passage that very many messages share is spread over many tasks.
    """
    held = F.when(~F.col("asks"), F.col("message_id"))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = places.groupBy("key", "span").agg(F.max(held).alias("last"), F.bool_or("asks").alias("asked")).select(
        "key", "span", "asked", F.max("last").over(before).alias("message_id")
    ).where("asked and message_id is not null").select("key", "span", "message_id", F.lit(False).alias("asks"))
    earlier = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return places.unionByName(carried, allowMissingColumns=True).withColumn("found", F.max(held).over(earlier)).where("asks")


def message_parents(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for the messages of ``parsed`` (``message_id, own, quoted``) whose quotation is found."""
    known = parsed.where("message_id is not null")
    each = known.select("message_id", F.lit(False).alias("asks"), F.inline("own")).unionByName(
        known.select("message_id", F.lit(True).alias("asks"), F.inline("quoted"))
    )
    # Sorted into ranges of ids, which the stored partition number keeps apart.
    each = common.stored(each.repartitionByRange("message_id").withColumn("span", F.spark_partition_id()), "message_passages")
    keys = F.array(*[F.struct(F.col(k).alias("key"), F.lit(k == "answering").alias("in_context")) for k in ("answering", "alone")])
    places = each.select("message_id", "span", "asks", F.col("alone").alias("passage"), "size", F.inline(keys))
    found = nearest_earlier(places).where("found is not null")
    chosen = found.groupBy("message_id", "passage").agg(F.max("size").alias("size"), F.max(F.struct("in_context", "found")).alias("best"))
    matched = chosen.groupBy("message_id", F.col("best.found").alias("parent_id")).agg(F.sum("size").alias("size"))
    return matched.groupBy("message_id").agg(F.max(F.struct("size", "parent_id")).alias("best")).select("message_id", "best.parent_id")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``message_id bigint, text``) by who answers whom.

    Returns one row per row of ``messages``: ``conversation_id`` (the id of
    the first message), ``depth`` (answers between the two), ``message_id``,
    ``parent_id`` and ``text`` without quotations. Sorting by these columns
    gives each conversation in reply order.

    Each quoted passage is taken from the nearest earlier message that says
    it, if possible as an answer to the same words. The message from which most
    characters are taken is the parent, the latest one of equals. Ids must rise
    with time: a parent has a smaller id than its answer, which also rules out
    circles. Messages without a quotation or whose
    quotation is found nowhere start a conversation. Null texts count as
    empty, and empty passages are not linked. Rows that repeat an id are
    answered alike. Rows without an id start conversations without one.
    Other columns are ignored.
    """
    lines = F.split(common.text_or_empty(), "\n")
    said = messages.select(
        "message_id", F.array_join(F.filter(lines, lambda x: level(x) == 0), "\n").alias("text"),
        *[said_at(lines, d).alias(f"said{d}") for d in range(3)],
    ).select("*", *[plain(F.col(f"said{d}")).alias(f"context{d}") for d in (1, 2)])
    parsed = said.select(
        "message_id", "text", passages(F.col("said0"), F.col("context1")).alias("own"), passages(F.col("said1"), F.col("context2")).alias("quoted")
    )
    parsed = common.stored(parsed, "parsed_messages")
    parents = common.stored(message_parents(parsed), "message_parents")
    # Each round doubles the distance to the ancestor that a message knows.
    known = parents.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).cast("bigint").alias("depth"))
    while True:
        above = known.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("higher"), F.col("depth").alias("more"))
        if known.join(above, "ancestor", "left_semi").isEmpty():
            break
        known = common.stored(
            common.join_groups(known, above, ["ancestor"], "left").select(
                "message_id", F.coalesce("higher", "ancestor").alias("ancestor"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "message_ancestors",
        )
    placed = parents.join(known, "message_id")
    return parsed.select("message_id", "text").join(placed, "message_id", "left").select(
        F.coalesce("ancestor", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", "parent_id", "text",
    )
