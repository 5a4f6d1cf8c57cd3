"""Conversations for training, made from trees of replies.

Self-joins that double their reach find ancestors at every power of two, and from
them the path from the root to every leaf. Paths are ranked by the scores of their messages, and each chosen one is
formatted as one conversation with the spans on which a model is trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_root

START, END = "<turn>", "</turn>\n"


def escape_text(text):
    """Put a backslash into every turn mark inside a text; marks that have some get one more."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape_text(text):
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def escape_role(role):
    """A role stands on the line of its mark, so its line breaks are written out."""
    return F.replace(F.replace(escape_text(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def unescape_role(role):
    whole = F.transform(F.split(role, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return unescape_text(F.array_join(whole, "\\"))


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Paths from root to leaf of reply trees, with ``tree``, ``leaf``, ``score``, ``path_rank`` and ``ids`` in order.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``; ids are unique
    within a tree. A message whose parent is null or missing is a root, a null
    score counts as 0, and messages that reply to each other in a circle are on
    no path. Paths rank by total score, then by leaf; ``best`` keeps that many
    of each tree. Each round doubles how far messages see, so the number of
    rounds is the logarithm of the longest path's length. Only leaves get whole
    paths: a tree of one long chain costs its length times that logarithm.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    answered = nodes.select("tree", F.col("parent").alias("id")).dropna(subset=["id"]).distinct().withColumn("answered", F.lit(True))
    steps = (
        nodes.join(known, ["tree", "parent"], "left")
        .join(answered, ["tree", "id"], "left")
        .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.col("answered").isNull().alias("leaf"))
        .checkpoint()
    )
    # Messages with an ancestor 1, 2, 4, ... replies above; in a circle their number stops falling.
    reach, before, pending = [steps.filter("up IS NOT NULL").select("tree", "id", "up")], None, steps.filter("up IS NOT NULL").count()
    while pending and pending != before:
        above = reach[-1].select("tree", F.col("id").alias("up"), F.col("up").alias("next"))
        reach.append(reach[-1].join(above, ["tree", "up"]).select("tree", "id", F.col("next").alias("up")).checkpoint())
        before, pending = pending, reach[-1].count()
    # A leaf sees each ancestor once, by the powers of two that make up its distance.
    leaves = steps.filter("leaf").join(reach[-1], ["tree", "id"], "left_anti") if pending else steps.filter("leaf")
    seen = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("distance"))
    for power in reversed(range(len(reach))):
        here, there = F.struct("id", "distance"), F.struct(F.col("up").alias("id"), (F.col("distance") + (1 << power)).alias("distance"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        seen = seen.join(reach[power], ["tree", "id"], "left").select("tree", "leaf", F.explode(both).alias("at")).select("tree", "leaf", "at.*")
    placed = seen.join(steps.select("tree", "id", "score"), ["tree", "id"])
    upward = F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "id", "score")))
    found = placed.groupBy("tree", "leaf").agg(upward.alias("path"))
    total = F.aggregate("path.score", F.lit(0.0), lambda so_far, score: so_far + score)
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    paths = found.select("tree", "leaf", total.alias("score"), F.col("path.id").alias("ids")).select("tree", "leaf", "score", rank.alias("path_rank"), "ids")
    return paths if best is None else paths.filter(F.col("path_rank") <= best)


def format_paths(paths: DataFrame, messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``tree``, ``leaf``, ``formatted`` and ``loss_spans`` of each path.

    A turn is ``<turn>role``, a line break, the text and ``</turn>``. Turn marks
    inside texts are escaped and can be restored. ``loss_spans`` are the places
    (``start`` from 0 and ``length``, in characters) of the texts of
    ``learned_role``. Null roles and texts count as empty.
    """
    text = escape_text(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = messages.select("tree", "id", F.col("role").eqNullSafe(learned_role).alias("learned"), head.alias("head"), text.alias("body"))
    turns = (
        paths.select("tree", "leaf", F.posexplode("ids").alias("position", "id"))
        .join(parts, ["tree", "id"])
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
    )
    earlier = Window.partitionBy("tree", "leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")
    placed = turns.select("tree", "leaf", "position", "turn", "learned", start.alias("start"), F.length("body").alias("length"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "turn", "learned", "start", "length")))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return (
        placed.groupBy("tree", "leaf")
        .agg(ordered.alias("turns"))
        .select("tree", "leaf", F.array_join(F.col("turns.turn"), "").alias("formatted"), spans.alias("loss_spans"))
    )


def read_turns(formatted):
    """Column ``array<struct<role, text>>`` of the turns in a formatted conversation."""
    turns = F.filter(F.split(formatted, END), lambda turn: turn != "")
    line = lambda turn: F.instr(turn, F.lit("\n"))
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape_role(F.substring(turn, F.lit(len(START) + 1), line(turn) - len(START) - 1)).alias("role"),
            unescape_text(F.substring(turn, line(turn) + 1, F.length(turn))).alias("text"),
        ),
    )


def learned_text(formatted, spans):
    """Column of all text that a formatted conversation trains on, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape_text(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages for :func:`reply_paths` from plain conversations: each turn replies to the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated turns
    follow each other by role and text; a turn without a number comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text")
    return numbered.select("*", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), F.lit(0.0).alias("score"))
