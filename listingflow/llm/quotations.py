"""Rebuild conversations from messages that quote each other, and drop the quotes.

Every ``>`` before a line quotes it one level deeper. Neighbouring lines of
one level, up to a blank line, form a passage. A quoted passage is linked to
the latest earlier message of its scope that wrote the same passage itself,
by a hash of the words. A message replies to the message it quotes at the
shallowest level. Messages joined by replies form a conversation, in which
each stands after the one it replies to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingflow.operators.graph import components

_QUOTE = r"^[ \t]*>"
_PREFIX = r"^(?:[ \t]*>)+[ \t]?"


def own_text(text: str) -> Column:
    """The text without quoted lines and outer blank lines; null stays null."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: ~line.rlike(_QUOTE))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(messages: DataFrame, scope: str, order: str, text: str) -> DataFrame:
    """(scope, at, level, hash) of every passage; level 0 is a message's own text."""
    lines = messages.select(F.col(scope).alias("scope"), F.col(order).alias("at"), F.posexplode(F.split(text, "\n", -1)).alias("line", "text"))
    prefix = F.regexp_extract("text", _PREFIX, 0)
    lines = lines.withColumns({"level": F.length(F.regexp_replace(prefix, "[^>]", "")), "text": F.regexp_replace("text", _PREFIX, "")})
    lines = lines.where(F.col("text").rlike(r"\S"))
    same = Window.partitionBy("scope", "at", "level").orderBy("line")
    lines = lines.withColumn("run", F.col("line") - F.row_number().over(same))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "text"))), lambda x: x["text"]), " ")
    whole = lines.groupBy("scope", "at", "level", "run").agg(joined.alias("text"))
    return whole.select("scope", "at", "level", F.xxhash64(F.lower(F.trim(F.regexp_replace("text", r"\s+", " ")))).alias("hash"))


def replies(messages: DataFrame, scope: str, order: str, text: str) -> DataFrame:
    """(scope, at, reply_to) of the messages that quote an earlier one."""
    found = passages(messages, scope, order, text)
    own = F.col("level") == 0
    # The writer of a passage is the latest own row before the quote, so common passages make no pairs.
    before = Window.partitionBy("scope", "hash").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    linked = found.withColumn("source", F.max(F.when(own, F.col("at"))).over(before)).where(~own & F.col("source").isNotNull())
    nearest = F.max_by("source", F.struct(-F.col("level"), "source"))
    return linked.groupBy("scope", "at").agg(nearest.alias("reply_to"))


def rebuild(messages: DataFrame, scope: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without quotes, with reply_to, thread (its first message's place) and position in the thread.

    ``order`` is a whole number that places a message in its scope. Null texts
    quote nothing and stay null; messages without a scope or place stand
    alone, and copies of one message share its links. Columns named like the
    new ones are replaced.
    """
    row = F.struct(*(c for c in messages.columns if c not in ("reply_to", "thread", "position"))).alias("_row")
    rows = messages.select(row, F.col(scope).alias("_scope"), F.col(order).cast("long").alias("_at"), own_text(text).alias("_own"))
    placed = messages.select(scope, F.col(order).cast("long").alias(order), text).dropna(subset=[scope, order]).dropDuplicates()
    quoting = placed.where(F.col(text).rlike("(?m)" + _QUOTE)).select(scope).distinct()
    links = replies(placed.join(quoting, scope, "left_semi"), scope, order, text).checkpoint()
    name = lambda at: F.struct(F.col("scope"), F.col(at).alias("at"))
    ends = links.select(F.explode(F.array(name("at"), name("reply_to"))).alias("node"), F.struct("scope", "at").alias("edge"))
    threads = components(ends).select(F.col("node.scope").alias("_scope"), F.col("node.at").alias("_at"), F.col("component.at").alias("thread"))
    found = threads.join(links.select(F.col("scope").alias("_scope"), F.col("at").alias("_at"), "reply_to"), ["_scope", "_at"], "left")
    joined = rows.join(found, ["_scope", "_at"], "left").withColumn("thread", F.coalesce("thread", "_at"))
    place = F.row_number().over(Window.partitionBy("_scope", "thread").orderBy("_at", "_own"))
    position = F.when(F.col("_scope").isNotNull() & F.col("_at").isNotNull(), place).otherwise(1)
    return (joined.withColumn("position", position).withColumn("_row", F.col("_row").withField(text, F.col("_own")))
            .select("_row.*", "reply_to", "thread", "position"))
