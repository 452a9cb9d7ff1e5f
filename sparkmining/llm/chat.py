"""Training conversations from reply trees, in a template that can be read back.

Messages of a conversation form trees: each may name the message it answers. Every
path from a first message to one without an answer is a branch. Parent links are
doubled by self-joins, so a thread of n messages takes about log2(n) joins, which
also give each branch its score, the sum over its messages. The best branches of a
conversation are then unfolded by the same links and written as one text each.

The template writes a message as ``<|turn|>role<|text|>text<|end|>``. Control strings
inside roles and texts, of this template and of other common ones (``</s>``,
``[INST]`` and the like), get a backslash after their first character, and those that
have backslashes there get one more, so nothing in a text can end its turn and every
text comes back exactly.

Null roles and texts are empty. Messages whose parent is missing start a tree of
their own. Parents that form a circle belong to no branch. Repeated message ids are
taken as one message, the first by role and text. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmining.llm.tables import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"

_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]))"
_ESCAPE = rf"([<\[]){_CONTROL}"
_UNESCAPE = rf"([<\[])\\{_CONTROL}"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``), each answering the one before.

    Rows of one turn are ordered by role and text, rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.withColumns(
        {"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)}
    )


def _jumps(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Links over 1, 2, 4, ... messages upwards, and each message's distance and score from its root.

    A link has ``conv_id, message_id, up`` and the score of the messages passed. A
    conversation takes part until all its messages know their root, so one very long
    thread costs the others nothing.
    """
    rows = links.count()
    reach = links.select("conv_id", "message_id", "up", F.lit(1).cast("long").alias("steps"), "score")
    jumps, settled = [], []
    while True:
        reach = stored(reach, "reply_trees")
        going_on = reach.filter("up IS NOT NULL")
        # No thread is longer than all messages; circles never end.
        if 2 ** len(jumps) > max(rows, 1) or going_on.isEmpty():
            break
        jumps.append(going_on.select("conv_id", "message_id", "up"))
        open_ = going_on.select("conv_id").distinct()
        settled.append(reach.join(open_, "conv_id", "left_anti"))
        reach = reach.join(open_, "conv_id", "left_semi")
        above = reach.select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("far"),
            F.col("steps").alias("more"), F.col("score").alias("extra"),
        )
        reach = reach.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "message_id", F.col("far").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("score") + F.coalesce("extra", F.lit(0.0))).alias("score"),
        )
    for part in settled:
        reach = reach.union(part)
    return jumps, reach.filter("up IS NULL").select("conv_id", "message_id", "steps", "score")


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """Messages of the ``best`` branches of each conversation, in order.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. Returns
    ``conv_id, branch`` (1 for the highest score; ties go to the longer branch, then
    to the smaller last message), ``place`` from 0, ``role`` and ``text``.
    """
    first = F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    messages = stored(messages.groupBy("conv_id", "message_id").agg(first.alias("m")).select("conv_id", "message_id", "m.*"), "reply_trees")
    known = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    links = messages.join(known, ["conv_id", "parent_id"], "left").select("conv_id", "message_id", "up", "score")
    jumps, depth = _jumps(links)
    answered = links.select("conv_id", F.col("up").alias("message_id")).filter("message_id IS NOT NULL").distinct()
    rank = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("steps"), "message_id")
    chosen = depth.join(answered, ["conv_id", "message_id"], "left_anti").withColumn("branch", F.row_number().over(rank))
    path = chosen.filter(F.col("branch") <= best).select("conv_id", "branch", "message_id", (F.col("steps") - 1).alias("place"))
    for power in reversed(range(len(jumps))):
        step = path.join(jumps[power], ["conv_id", "message_id"]).select(
            "conv_id", "branch", F.col("up").alias("message_id"), (F.col("place") - 2**power).alias("place")
        )
        path = stored(path.union(step), "reply_trees")
    return path.join(messages, ["conv_id", "message_id"]).select("conv_id", "branch", "place", "role", "text")


def formatted(turns: DataFrame, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """One row per branch of ``turns``: its text in the template, and where loss is taken.

    ``segments`` cuts ``text`` into parts that are under the loss mask or not; what is
    under it is each text of ``learnt_role``, without its marks.
    """
    turn = F.struct("place", "role", "text")
    grouped = turns.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
        return F.array(
            part(head, F.lit(False)), part(escaped(t["text"]), t["role"] == learnt_role), part(F.lit(END), F.lit(False))
        )

    segments = F.flatten(F.transform("turns", parts))
    cut = grouped.select("conv_id", "branch", segments.alias("segments"))
    return cut.select("conv_id", "branch", F.array_join("segments.text", "").alias("text"), "segments")


def read_back(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.filter(F.split(text, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
