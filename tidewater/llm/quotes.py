"""Conversations rebuilt from mail-style quotations, in DataFrame expressions only.

A message quotes others in lines that start with ``>``, one sign per level. Each
run of lines at one level is a passage, normalised and hashed. What a message
says itself (level 0) is looked up by passage: a quote belongs to the latest earlier
message that said it. A message replies to the one found for the passage it quotes at
the lowest level that finds any, and there for the passage with the fewest copies. So a
reply to an empty or missing message still joins the conversation it quotes.

Following replies upwards by doubling finds the start of every conversation, so a
thread of a thousand messages takes ten steps, and messages that have reached it take
no further part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import ordered_parts
from tidewater.session import cut_lineage


def quoted_passages(text: Column) -> Column:
    """Runs of lines at one quote level, as an array of ``level, passage`` in text order.

    White space between signs is ignored, and blank lines end a passage without
    being one. Time grows with the length of the text, however many lines or signs it has.
    """
    signs = r"^[ \t>]*"
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, signs, 0), "[^>]", "")).alias("level"), F.regexp_replace(x, signs, "").alias("passage")))

    def blank(line: Column) -> Column:
        return F.trim(line["passage"]) == ""

    def starts(lines: Column) -> Column:
        def new(line: Column, at: Column) -> Column:
            before = F.get(lines, at - 1)
            return F.when((at == 0) | blank(line) | blank(before) | (line["level"] != before["level"]), at)
        return F.filter(F.transform(lines, new), lambda at: at.isNotNull())

    def passages(lines: Column, starts: Column) -> Column:
        def joined(at: Column, k: Column) -> Column:
            run = F.slice(lines, at + 1, F.coalesce(F.get(starts, k + 1), F.size(lines)) - at)
            return F.struct(F.get(lines, at)["level"].alias("level"), F.array_join(F.transform(run, lambda x: x["passage"]), "\n").alias("passage"))
        return F.filter(F.transform(starts, joined), lambda p: ~blank(p))

    return _bound(lines, lambda x: _bound(starts(x), lambda at: passages(x, at)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passage_hash(passage: Column) -> Column:
    """Equal for passages that differ in case, white space and line breaks only."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(passage, r"\s+", " "))))


def latest_sayings(passages: DataFrame) -> DataFrame:
    """The quoted rows of ``passages`` (``message_id, level, hash``) that an earlier message said, with the latest such message as ``said_by``
    and the number of times any message said it as ``copies``.

    All rows are read once in order of passage and message. The order is split by
    range, so a passage that very many messages say or quote is spread over many
    tasks; each part takes over the last saying of the parts before it.
    """
    rows, part = ordered_parts(passages, ["hash"], ["message_id"])
    rows = rows.withColumn("part", part)
    saying = F.when(F.col("level") == 0, F.struct("hash", "message_id"))
    # Sayings rise along the order, so the largest so far is the last one. A message's quotes come before what it says itself.
    so_far = Window.partitionBy("part").orderBy("hash", "message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("part").agg(F.max(saying).alias("last")).select("part", F.max("last").over(before).alias("carried"))
    last = rows.withColumn("here", F.max(saying).over(so_far)).where("level > 0").join(F.broadcast(carried), "part").withColumn("last", F.coalesce("here", "carried"))
    copies = rows.groupBy("hash", "part").agg(F.count(saying).alias("copies")).withColumn("copies", F.sum("copies").over(Window.partitionBy("hash")))
    return last.where("last.hash = hash").join(copies, ["hash", "part"]).select("message_id", "level", "hash", F.col("last.message_id").alias("said_by"), "copies")


def link_quotations(messages: DataFrame) -> DataFrame:
    """``message_id, reply_to, conversation_id, depth, text`` for every row of ``messages``.

    ``messages`` has ``message_id`` (rising with the time of sending) and
    ``text``. ``text`` is returned without quotations. A message without a quote, or whose quotes no earlier message
    said, starts a conversation of its own: ``reply_to`` is null and ``depth`` 0.
    Ordering a conversation by ``depth, message_id`` puts every reply after what it
    answers. Null texts become empty; rows without an id are left out, repeated ones counted once.
    """
    parts = cut_lineage(messages.where("message_id IS NOT NULL").select("message_id", quoted_passages(F.col("text")).alias("passages")), "passages")
    parts = parts.dropDuplicates(["message_id"])
    each = parts.select("message_id", F.explode("passages").alias("p")).select("message_id", F.col("p.level").alias("level"), passage_hash(F.col("p.passage")).alias("hash"))
    replies = latest_sayings(each).groupBy("message_id").agg(F.min_by("said_by", F.struct("level", "copies", -F.col("said_by"))).alias("reply_to"))
    # ``up`` is the message ``depth`` replies above; looking up its own ``up`` doubles the distance.
    rising = cut_lineage(replies.select("message_id", "reply_to", F.col("reply_to").alias("up"), F.lit(1).cast("bigint").alias("depth")), "replies")
    settled = rising.where("false")
    while not rising.isEmpty():
        higher = settled.union(rising).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        above = cut_lineage(rising.join(higher, "up", "left").select(
            "message_id", "reply_to", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNull().alias("at_start")), "replies")
        settled, rising = settled.union(above.where("at_start").drop("at_start")), above.where("NOT at_start").drop("at_start")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["passage"]), "\n\n")
    return parts.join(settled, "message_id", "left").select(
        "message_id", "reply_to", F.coalesce("up", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), own.alias("text"))
