"""Turn reply trees into training conversations.

Messages point to the message they answer. Self-joins that double their reach each time list the
path from every last reply up to its root: a path of n messages takes about log2(n) joins. The
branches of a tree are ranked by the mean score of their messages, and each chosen branch becomes
one string with the character ranges that a model is trained on (the assistant's texts).

Every turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Control strings of common chat templates that occur inside a text get a backslash after
their first character, which ``turns_of`` takes out again.

Null texts and roles are written as empty ones. A message whose parent is absent starts a
conversation. Messages below a reply cycle have no root and give no conversation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from scholarflow.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of the control strings <|im_start|>, <|im_end|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"(\|im_(?:start|end)\|>|/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def reply_chains(turns: DataFrame, chat: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages (tree, id, parent, role, text, score) of conversations stored as numbered turns.

    Each turn answers the one before it. Turns with equal numbers are ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy(chat).orderBy(turn, "role", "text"))
    return turns.select(F.col(chat).alias("tree"), place.alias("id"), "role", "text").select(
        "tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def branch_paths(messages: DataFrame) -> DataFrame:
    """(chat, leaf, id, up) for each message on the way from a last reply to its root.

    ``messages`` has the columns chat, id and parent; ``up`` counts the replies below.
    """
    known = messages.select("chat", F.col("id").alias("parent"))
    step = stored(messages.select("chat", "id", "parent").join(known, ["chat", "parent"]).select("chat", "id", "parent").distinct(), "replies")
    leaves = messages.select("chat", "id").distinct().join(step.select("chat", F.col("parent").alias("id")), ["chat", "id"], "left_anti")
    longest = messages.groupBy("chat").count().agg(F.max("count")).first()[0] or 1
    steps = []
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        steps.append(step)
        step = stored(step.join(step.toDF("chat", "parent", "next"), ["chat", "parent"]).select("chat", "id", F.col("next").alias("parent")), "replies")
        if step.isEmpty():
            break
    # A message with as many ancestors as its tree has messages lies below a cycle.
    leaves = leaves.join(step.select("chat", "id"), ["chat", "id"], "left_anti")
    paths = stored(leaves.select("chat", F.col("id").alias("leaf"), "id", F.lit(0).alias("up")), "branches")
    for k in reversed(range(len(steps))):
        above = paths.join(steps[k], ["chat", "id"]).select("chat", "leaf", F.col("parent").alias("id"), (F.col("up") + 2**k).alias("up"))
        paths = stored(paths.unionByName(above), "branches")
    return paths


def formatted_chats(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """(tree, leaf, score, formatted, loss) for the ``branches`` best branches of each tree.

    ``messages`` has the columns tree, id (unique in its tree), parent, role, text and score.
    ``loss`` lists the (start, end) ranges of the assistant's texts in ``formatted``, in
    characters. All branches are kept if ``branches`` is None. Equal scores rank by leaf id.
    """
    messages = stored(messages.select(F.to_json(F.array("tree")).alias("chat"), "tree", "id", "parent", "role", "text", "score"), "messages")
    paths = branch_paths(messages)
    if branches is not None:
        means = paths.join(messages.select("chat", "id", "score"), ["chat", "id"]).groupBy("chat", "leaf").agg(F.avg("score").alias("mean"))
        rank = F.row_number().over(Window.partitionBy("chat").orderBy(F.desc_nulls_last("mean"), "leaf"))
        paths = paths.join(means.withColumn("rank", rank).where(F.col("rank") <= branches).select("chat", "leaf"), ["chat", "leaf"])
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = paths.join(messages, ["chat", "id"]).select(
        "chat", "leaf", "tree", "up", "score", (F.coalesce("role", F.lit("")) == "assistant").alias("learn"), head.alias("head"), body.alias("body")
    )
    before = Window.partitionBy("chat", "leaf").orderBy(F.desc("up"))
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(before) - len(END)
    turn = F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(END)).alias("piece"), "learn", (F.col("end") - F.length("body")).alias("start"), "end")
    return (
        turns.withColumn("end", end).groupBy("chat", "leaf")
        .agg(F.first("tree").alias("tree"), F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree", "leaf", "score",
            F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["end"])).alias("loss"),
        )
    )


def turns_of(formatted: Column) -> Column:
    """The (role, text) turns written in a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    body = lambda p: F.substr(p, F.lit(len(START) + 1))
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(body(p), "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text in the ``loss`` ranges of ``formatted``, as it was before escaping."""
    return F.array_join(
        F.transform(loss, lambda r: unescaped(F.substr(formatted, (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int")))), ""
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as numbered turns and describe what their strings hold."""
    chats = formatted_chats(reply_chains(turns))
    read = chats.select(
        F.col("tree").alias("conv_id"), turns_of(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
