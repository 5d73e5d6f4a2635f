"""Rebuilding conversations from messages that quote each other.

Mail and forum archives often lack reply links, but replies quote what they answer. Lines that
start with ``>`` are quotes, one level per mark. Neighbouring lines of one level form a passage,
blank lines aside. Each passage and each of its lines is normalised, hashed and looked up among
those that earlier messages wrote themselves; the latest earlier message wins.

A reply's parent is the message that most of the text quoted at one level leads to. The outermost
level comes first, as it quotes the direct parent, and deeper levels follow where the archive lacks
that message. At each level whole passages come before single lines, so a greeting or signature
that its author used again later misleads nobody. Following parents gives each message its
conversation and its place in reply order.

The lookup sorts hashes by message over range partitions and carries the last writer of a hash
from one partition to the next, so a phrase that half of all messages share is spread over many
tasks and never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefit.sources.tables import materialize, new_work_dir

MARKS = r"^((?:[ \t]*>)+)"
#: A parent must account for this share of the characters that a reply quotes at one level.
MIN_QUOTED_SHARE = 0.5


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[ \t]", ""))


def normalised_line(line: Column) -> Column:
    """The line without quote marks, in lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """The text without its quoted lines."""
    lines = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(MARKS))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def last_writer(lines: DataFrame, folder: str) -> DataFrame:
    """For each quoted hash, ``writer``: the latest earlier message with that hash as its own.

    ``lines`` has ``hash``, ``message_id`` and ``level``, which is 0 for a message's own text.
    Hashes that no earlier message wrote are left out; other columns are kept.
    """
    at = F.struct("hash", "message_id")
    stored = materialize(
        lines.repartitionByRange("hash", "message_id").withColumn("part", F.spark_partition_id()), folder)
    own = F.when(F.col("level") == 0, at)
    inside = Window.partitionBy("part").orderBy("hash", "message_id", F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored.groupBy("part").agg(F.max(own).alias("top")).select("part", F.max("top").over(earlier).alias("carried"))
    found = stored.withColumn("seen", F.last(own, ignorenulls=True).over(inside)).where("level > 0")
    return found.join(carried, "part").withColumn("seen", F.coalesce("seen", "carried")).where(
        "seen.hash = hash AND seen.message_id < message_id").select(*lines.columns, F.col("seen.message_id").alias("writer"))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """``message_id``, ``level``, ``passage`` (a number), ``at``, ``hash`` and ``chars`` of each line with text."""
    lines = messages.select("message_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "message_id", "at", quote_level(F.col("line")).alias("level"), normalised_line(F.col("line")).alias("line")
    ).where("line <> ''").select("message_id", "at", "level", F.xxhash64("line").alias("hash"), F.length("line").alias("chars"))
    order = Window.partitionBy("message_id").orderBy("at")
    starts = lines.withColumn("starts", (F.col("level") != F.lag("level", 1, -1).over(order)).cast("int"))
    return starts.withColumn("passage", F.sum("starts").over(order)).drop("starts")


def reply_links(messages: DataFrame, folder: str) -> DataFrame:
    """``message_id`` and ``parent_id`` of each message that quotes an earlier one."""
    lines = materialize(quoted_lines(messages), f"{folder}/lines")
    passages = lines.groupBy("message_id", "level", "passage").agg(
        F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("lines"), F.sum("chars").alias("chars")).select(
        "message_id", "level", F.xxhash64(F.col("lines.hash")).alias("hash"), "chars", F.lit(False).alias("single"))
    both = passages.unionByName(lines.select("message_id", "level", "hash", F.col("chars").cast("long"), F.lit(True).alias("single")))
    votes = last_writer(both, f"{folder}/lookup").groupBy("message_id", "level", "single", "writer").agg(F.sum("chars").alias("chars"))
    quoted = lines.where("level > 0").groupBy("message_id", "level").agg(F.sum("chars").alias("quoted"))
    enough = votes.join(quoted, ["message_id", "level"]).where(F.col("chars") >= MIN_QUOTED_SHARE * F.col("quoted"))
    return enough.groupBy("message_id").agg(
        F.min_by("writer", F.struct("level", "single", -F.col("chars"), -F.col("writer"))).alias("parent_id"))


def reply_places(links: DataFrame, folder: str) -> DataFrame:
    """Each reply's ``parent_id``, ``conversation_id`` (its first message) and ``depth`` below it.

    Each round doubles how far a message looks back, so long threads take few rounds.
    """
    places = materialize(links.select(
        "message_id", "parent_id", F.col("parent_id").alias("conversation_id"),
        F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done")), f"{folder}/0")
    step = 0
    while (going := places.where("NOT done")).take(1):
        step += 1
        above = places.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("top"),
                              F.col("depth").alias("more"), F.col("done").alias("top_done"))
        moved = going.join(above, "conversation_id", "left").select(
            "message_id", "parent_id", F.coalesce("top", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("top_done", F.lit(True)).alias("done"))
        places = materialize(moved.unionByName(places.where("done")), f"{folder}/{step}")
    return places.drop("done")


def build_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                        role_col: str = "role") -> DataFrame:
    """One row per message: its conversation, place in it and own text, ready for a chat template.

    Ids ascend in time. Sorting a conversation by ``depth``, then ``message_id``, gives reply
    order. ``turn`` is the message in chat markup, without quotes. A message that quotes nothing
    known starts a conversation of its own at depth 0. Null texts are empty; rows with a null id
    are left out; rows that repeat an id are one message, of which one is kept. Of writers that
    account for equally much of a quote, the latest is the parent. Texts may have any length, other
    columns are ignored, and an empty table gives an empty result.
    """
    folder = new_work_dir(messages.sparkSession, "threads")
    messages = messages.select(
        F.col(id_col).cast("long").alias("message_id"), F.col(role_col).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("message_id IS NOT NULL").dropDuplicates(["message_id"])
    messages = materialize(messages, f"{folder}/messages")
    places = reply_places(reply_links(messages, f"{folder}/links"), f"{folder}/places")
    return messages.join(places, "message_id", "left").select(
        "message_id", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"), "role", own_text(F.col("text")).alias("text")).withColumn(
        "turn", F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text", F.lit("\n<|end|>")))
