"""Chat formatting of reply trees: every chosen path from a first message to a last reply is one conversation.

Messages name the message they answer.  Paths are enumerated by joining the
reply links with themselves: each round doubles how far a link reaches, so a
thread of a thousand replies takes ten rounds.  A turn is written as

    <role>ROLE</role><turn>TEXT</turn>

In roles and texts a backslash is doubled and ``<`` is followed by one, so no
text can look like a mark of the template, and reading it back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

ROLE, TURN, END = "<role>", "</role><turn>", "</turn>\n"


def escaped(text: Column) -> Column:
    """The text with nothing in it that reads as a mark; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<"), F.lit("<\\"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(<)\\|\\(\\)", "$1$2")


def linear_threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before.

    Rows with equal turns follow each other by role and text; rows without a
    turn come last.  A repeated row is one more turn.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).select("*", F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id"), F.lit(0.0).alias("score"))


def _same_message(left: str, right: str) -> Column:
    return F.expr(f"{left}.conv_id <=> {right}.conv_id AND {left}.node = {right}.message_id")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each conversation, one row per message on them.

    Returns ``conv_id``, ``branch`` (1 is the best), ``leaf``, ``message_id``
    and ``height`` (0 at the leaf).  A path is worth the mean score of its
    messages, a missing score counting as 0; of equal paths the one with the
    smaller leaf id comes first.  A message that answers none, a later or an
    unknown one starts a path.
    """
    known = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    links = (
        known.alias("m")
        .join(known.alias("p"), F.expr("m.conv_id <=> p.conv_id AND m.parent_id = p.message_id AND p.message_id < m.message_id"))
        .select("m.conv_id", "m.message_id", F.col("p.message_id").alias("node"))
    )
    reach = stored(links)
    answered = F.expr("m.conv_id <=> a.conv_id AND m.message_id = a.node")
    leaves = known.alias("m").join(reach.alias("a"), answered, "left_anti")
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf"), F.col("message_id").alias("node"), F.lit(0).alias("height"))
    step = 1
    while not reach.isEmpty():
        up = F.struct(F.col("r.node").alias("node"), (F.col("w.height") + step).alias("height"))
        own = F.struct("w.node", "w.height")
        paths = (
            paths.alias("w")
            .join(reach.alias("r"), _same_message("w", "r"), "left")
            .select("w.conv_id", "w.leaf", F.inline(F.when(F.col("r.node").isNull(), F.array(own)).otherwise(F.array(own, up))))
        )
        reach = stored(
            reach.alias("w").join(reach.alias("r"), _same_message("w", "r")).select("w.conv_id", "w.message_id", "r.node")
        )
        step *= 2
    paths = stored(paths)
    scored = (
        paths.alias("w")
        .join(known.alias("r"), _same_message("w", "r"))
        .groupBy("w.conv_id", "w.leaf")
        .agg(F.avg("r.score").alias("worth"))
    )
    best = Window.partitionBy("conv_id").orderBy(F.desc("worth"), "leaf")
    chosen = scored.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches)
    return (
        paths.alias("w")
        .join(chosen.alias("c"), F.expr("w.conv_id <=> c.conv_id AND w.leaf = c.leaf"))
        .select("w.conv_id", "c.branch", "w.leaf", F.col("w.node").alias("message_id"), "w.height")
    )


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: ``conv_id``, ``branch``, ``formatted``, ``loss``.

    ``messages`` holds ``conv_id``, ``message_id`` (unique in its
    conversation), ``parent_id``, ``role``, ``text`` and ``score``; more columns
    play no part.  ``loss`` lists where the assistant's escaped texts stand in ``formatted``, as
    ``start`` (from 0) and ``length`` in characters.  Null roles and texts count as empty.
    """
    messages = stored(messages.select("conv_id", "message_id", "parent_id", "role", "text", "score"))
    turns = (
        reply_paths(messages, branches)
        .withColumnRenamed("message_id", "node")
        .alias("w")
        .join(messages.alias("r"), _same_message("w", "r"))
        .select("w.conv_id", "w.branch", "w.height", F.col("r.role").eqNullSafe("assistant").alias("learnt"),
                F.concat(F.lit(ROLE), escaped(F.col("r.role")), F.lit(TURN)).alias("head"), escaped(F.col("r.text")).alias("said"))
    )
    before = Window.partitionBy("conv_id", "branch").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("said") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("*", start.alias("start")).groupBy("conv_id", "branch").agg(
        F.sort_array(F.collect_list(F.struct("start", "head", "said", "learnt"))).alias("turns")
    )
    return placed.select(
        "conv_id",
        "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(END))), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["learnt"]),
            lambda t: F.struct(t["start"].alias("start"), F.length(t["said"]).alias("length")),
        ).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.split(formatted, END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.substr(F.substring_index(p, TURN, 1), F.lit(len(ROLE) + 1))).alias("role"),
            unescaped(F.substring_index(p, TURN, -1)).alias("text"),
        ),
    )


def read_loss(formatted: str = "formatted", loss: str = "loss") -> Column:
    """The assistant's texts as the loss mask covers them, unescaped, in order and with nothing between them."""
    return F.array_join(
        F.transform(loss, lambda s: unescaped(F.substr(F.col(formatted), (s["start"] + 1).cast("int"), s["length"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and report what can be read back from the formatted text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = format_trees(linear_threads(turns)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss().alias("learnt")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
