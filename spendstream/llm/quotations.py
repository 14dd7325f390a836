"""Rebuild reply threads from quotations, and drop the quotations.

A message that answers another often repeats lines of it behind ``>`` marks,
one per level. Each quoted line is looked up by hash among the lines that
earlier messages of the same conversation said themselves; the message it came
from is the one replied to. Threads then read in order, every reply after what
it answers, with nothing said twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import prepare, without
from spendstream.operators.ordered import rank_within_key
from spendstream.session import cut_lineage

#: One or more ``>`` at the start of a line, blanks between them allowed.
QUOTE_MARKS = r"^[ \t]*(?:>[ \t]?)+"
ADDED = ["reply_to", "thread", "position"]


def parse_quotes(text: Column) -> Column:
    """The lines of a text as ``level`` (how many ``>`` stand before it) and ``line`` (without them)."""

    def line(raw: Column) -> Column:
        marks = F.regexp_extract(raw, QUOTE_MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace(raw, QUOTE_MARKS, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line)


def passage_key(line: Column) -> Column:
    """A hash of a line that case and white space don't change; null if nothing is left of it."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Threads of ``messages`` (``conv_id``, ``turn``, ``text``, and any other columns).

    ``text`` loses its quoted lines. ``reply_to`` is the turn that the message
    answers: among the quoted lines of the lowest level that can be traced, the
    latest source; null if it quotes nothing traceable. A line belongs to the
    first turn that says it. ``thread`` is the first turn of the message's
    thread, ``position`` its place there from 1, in order of turns.

    Rows that repeat a ``conv_id`` and ``turn`` share their links and stand side
    by side. Rows without either keep their own text and get null links. Null
    texts stay null. Columns named like the new ones are replaced.
    """
    prepare(messages.sparkSession)
    rows = without(messages, *ADDED, "_lines", "_thread")
    parsed = cut_lineage(rows.withColumn("_lines", parse_quotes(F.col("text"))))
    lines = parsed.dropna(subset=["conv_id", "turn"]).select("conv_id", "turn", F.explode("_lines").alias("_l")).select(
        "conv_id", "turn", F.col("_l.level").alias("level"), passage_key(F.col("_l.line")).alias("passage")
    ).dropna(subset=["passage"])
    said = lines.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    quoted = lines.where("level > 0").groupBy("conv_id", "turn", "passage").agg(F.min("level").alias("level"))
    traced = quoted.join(said, ["conv_id", "passage"]).where("source < turn")
    # The lowest level first, then the latest source.
    replies = cut_lineage(traced.groupBy("conv_id", "turn").agg(F.min_by("source", F.struct("level", -F.col("source"))).alias("reply_to")))

    threads = _first_turns(replies)
    links = threads.join(replies, ["conv_id", "turn"], "left")
    own = F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    cut = F.when(F.exists("_lines", lambda x: x["level"] > 0), F.trim(own)).otherwise(F.col("text"))
    linked = parsed.withColumn("text", F.when(F.col("text").isNotNull(), cut)).drop("_lines").join(links, ["conv_id", "turn"], "left")
    linked = linked.withColumn("thread", F.coalesce("thread", F.when(F.col("conv_id").isNotNull(), F.col("turn"))))
    keyed = linked.withColumn("_thread", F.struct("conv_id", "thread"))
    ordered = rank_within_key(keyed, "_thread", ["turn", F.xxhash64("text")], "position")
    position = F.when(F.col("thread").isNotNull(), F.col("position"))
    return ordered.withColumn("position", position).select(*rows.columns, *ADDED)


def _first_turns(replies: DataFrame) -> DataFrame:
    """``conv_id, turn, thread`` for all messages of threads: follow replies back to the first turn.

    Each pass doubles the distance looked back, and leaves out messages that have arrived.
    """
    arrived = replies.select("conv_id", F.col("reply_to").alias("turn"), F.col("reply_to").alias("thread")).where("false")
    moving = replies.select("conv_id", "turn", F.col("reply_to").alias("up"))
    while moving.limit(1).count():
        known = moving.unionAll(arrived).select("conv_id", F.col("turn").alias("up"), F.col("up").alias("_next"))
        looked = cut_lineage(moving.join(known, ["conv_id", "up"], "left").select("conv_id", "turn", "up", "_next"))
        arrived = arrived.unionAll(looked.where("_next is null").select("conv_id", "turn", "up"))
        moving = looked.where("_next is not null").select("conv_id", "turn", F.col("_next").alias("up"))
    return arrived
