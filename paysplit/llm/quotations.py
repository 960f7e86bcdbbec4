"""Conversations rebuilt from the quotations in their messages.

Replies quote what they answer behind ">" marks, one for each level.  Every quoted line is hashed after
normalising and matched with the latest earlier message that wrote it itself, if possible above the same
quotation, which tells copies of a message in several conversations apart; the message that accounts for most
of a reply's first level is what it replies to.  Following these links gives conversations whose messages
can be read in order, without the quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paysplit.session import materialize, release

MARKS = r"^\x20{0,3}(>\x20?)+"


def _lines(text: Column) -> Column:
    """Lines with their quote level and the text behind the marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
                        F.substring(line, F.length(marks) + 1, F.length(line)).alias("content"))
    return F.transform(F.split(text, "\n"), parse)


def _conversations(linked: DataFrame) -> DataFrame:
    """(message_id, top, depth): the first message above every message, and the replies between the two.

    Each pass doubles how far a message sees.  Only messages that don't see their first message yet take
    part, so the work follows the messages, not the longest conversation.  Parents are earlier, so there
    are no cycles.
    """
    spark = linked.sparkSession
    reply = F.col("parent_id").isNotNull()
    places = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                           reply.cast("int").alias("depth"), (~reply).alias("found"))
    found, open_ = places.where("found"), places.where("not found")
    while not open_.isEmpty():
        above = found.unionByName(open_).select(F.col("message_id").alias("top"), F.col("top").alias("next"),
                                                F.col("depth").alias("more"), F.col("found").alias("last"))
        seen = materialize(spark, open_.drop("found").join(above, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("last").alias("found")))
        found, open_ = found.unionByName(seen.where("found")), seen.where("not found")
    return found.drop("found")


def _latest_writers(lines: DataFrame) -> DataFrame:
    """The quoted ones of ``lines`` with the latest earlier message that wrote the same key, or null.

    Rows are dealt by ranges of key and time, so a frequent key is spread; each part starts with the latest
    writer of the parts before it.
    """
    writes = F.col("level") == 0
    dealt = materialize(lines.sparkSession, lines.withColumn("writes", writes).repartitionByRange("key", "sent", "writes")
                        .withColumn("part", F.spark_partition_id()))
    own = F.when(F.col("writes"), F.struct("sent", "message_id"))
    parts = dealt.groupBy("key", "part").agg(F.max(own).alias("last"))
    before = parts.select("key", "part", F.max("last").over(
        Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    # Of equal times, quotations come first: only earlier messages can be quoted.
    so_far = Window.partitionBy("key", "part").orderBy("sent", "writes").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn("near", F.max(own).over(so_far)).where("not writes")
            .join(before.where("before is not null"), ["key", "part"], "left")
            .withColumn("writer", F.coalesce("near", "before").getField("message_id")))


def link_quotations(messages: DataFrame, id_col: str = "message_id", order_col: str = "sent",
                    text_col: str = "text") -> DataFrame:
    """Messages in conversation and reply order, without their quotations.

    Returns message_id, conversation_id (its first message), parent_id (the message replied to, null for a
    first message), depth (replies between the two), sent, n_quoted and n_linked (quoted lines with words,
    and those whose writer is known), and text (the message's own lines).  The rows are sorted by conversation
    and then by order of sending, in which every reply follows what it answers.

    Only earlier messages can be quoted.  A reply that quotes nothing known starts a conversation.  If the
    quoted message is missing but one that it quoted is there, the reply is linked to that.  A line written by
    several messages counts for the latest before the reply, first among those that quote the same; the longest share of quoted text decides.  Rows without id or
    order are left out, equal ids count as one message (its smallest text); a null text is an empty one.
    """
    spark = messages.sparkSession
    sent = (messages.select(F.col(id_col).alias("message_id"), F.col(order_col).alias("sent"),
                            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .where("message_id is not null and sent is not null")
            .groupBy("message_id").agg(F.min(F.struct("sent", "text")).alias("m"))
            .select("message_id", "m.sent", _lines(F.col("m.text")).alias("lines")))
    sent = materialize(spark, sent)
    plain = F.trim(F.regexp_replace(F.lower("line.content"), r"[\x20\x09-\x0D]+", " "))
    lines = (sent.select("message_id", "sent", F.posexplode("lines").alias("at", "line"))
             .select("message_id", "sent", "at", "line.level", plain.alias("plain")).where("plain <> ''")
             .select("message_id", "sent", "at", "level", F.xxhash64("plain").alias("passage"), F.length("plain").alias("size")))
    nested = lines.where("level > 0").groupBy("message_id", (F.col("level") - 1).alias("level")).agg(F.bit_xor("passage").alias("nested"))
    keys = F.array_compact(F.array(F.struct(F.lit(False).alias("whole"), F.col("passage").alias("key")), F.when(
        F.col("nested").isNotNull(), F.struct(F.lit(True).alias("whole"), F.xxhash64("passage", "nested").alias("key")))))
    keyed = (lines.join(nested, ["message_id", "level"], "left").withColumn("k", F.explode(keys))
             .select("message_id", "sent", "at", "level", "size", "k.whole", "k.key"))
    quoted = materialize(spark, _latest_writers(keyed).groupBy("message_id", "at", "level", "size").agg(
        F.max(F.when(F.col("writer").isNotNull(), F.struct("whole", "writer"))).getField("writer").alias("writer")))
    votes = quoted.groupBy("message_id", "level", "writer").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    known = F.col("writer").isNotNull()
    links = votes.groupBy("message_id").agg(
        F.max(F.when(known, F.struct(-F.col("level"), F.col("size"), F.col("writer").alias("writer")))).getField("writer").alias("parent_id"),
        F.sum("n").alias("n_quoted"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_linked"))

    linked = materialize(spark, sent.select("message_id").join(links, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked")))
    release(spark, quoted)
    places = _conversations(linked)
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["content"]), "\n")
    return (sent.select("message_id", "sent", own.alias("text")).join(linked, "message_id").join(places, "message_id")
            .select("message_id", F.col("top").alias("conversation_id"), "parent_id", "depth", "sent",
                    "n_quoted", "n_linked", F.btrim("text", F.lit(" \t\r\n")).alias("text"))
            .orderBy("conversation_id", "sent", "message_id"))
