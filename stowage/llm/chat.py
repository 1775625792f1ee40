"""Reply trees as training conversations: paths from the first message to a last reply.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from stowage.llm.storage import stored

TURN, END = "<s>", "</s>"
#: Strings that steer a model; inside texts they get a backslash after their first character.
_CONTROL = r"/?(?:s>|INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; those that have backslashes already get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def _role_name(role: Column) -> Column:
    return F.replace(F.replace(escape(F.coalesce(role, F.lit(""))), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Per power of two, who stands that many replies above whom; and each message's depth and total score.

    Each self-join doubles the distance, so a thread of a thousand replies takes ten.
    """
    parents = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    state = stored(messages.join(parents, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("above"), F.lit(1).cast("bigint").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total")), "replies")
    jumps = []
    most = state.count()
    while not state.filter("above is not null").isEmpty() and 2 ** len(jumps) <= most:
        jumps.append(state.filter("above is not null").select("tree", "id", "above"))
        upper = state.select("tree", F.col("id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"),
                             F.col("total").alias("rest"))
        # Messages that have reached their root are looked up, but not joined again.
        moved = state.filter("above is not null").join(upper, ["tree", "above"]).select(
            "tree", "id", F.col("next").alias("above"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("rest")).alias("total"))
        state = stored(state.filter("above is null").unionByName(moved), "replies")
    return jumps, state.filter("above is null").select("tree", "id", "depth", "total")


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every reply tree, each formatted as one conversation.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent``, ``role``, ``text`` and ``score``.  A message whose
    parent is null or missing starts a thread.  Branches rank by mean score, then length, then
    the smallest leaf; a null score is 0.  Messages with a null ``tree`` are one tree.  Messages that reply to each other in a circle
    hang on no root and are in no path.

    Returns ``tree``, ``leaf``, ``turns``, ``mean_score``, ``formatted`` and ``segments``.  A turn is written ``<s>role``,
    a line break, the text and ``</s>``; control strings in texts are escaped, see :func:`escape`.  ``segments``
    are the pieces of ``formatted`` in order, and ``loss`` marks those a model learns from: the texts of
    the assistant.  A null text counts as empty.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # unlike a bare null, a struct that holds one equals itself
    jumps, depths = _ancestors(messages)
    replied = messages.select("tree", F.col("parent").alias("id")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("mean_score"), F.desc("depth"), "leaf")
    chosen = (depths.join(replied, ["tree", "id"], "left_anti")
              .select("tree", F.col("id").alias("leaf"), "depth", (F.col("total") / F.col("depth")).alias("mean_score"))
              .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= branches).drop("place"))
    path = chosen.select("tree", "leaf", F.col("leaf").alias("id"), F.lit(0).cast("bigint").alias("up"))
    for k, jump in enumerate(jumps):
        path = path.unionByName(path.join(jump, ["tree", "id"]).select(
            "tree", "leaf", F.col("above").alias("id"), (F.col("up") + 2 ** k).alias("up")))
        path = stored(path, "paths")
    head = F.concat(F.lit(TURN), _role_name(F.col("role")), F.lit("\n"))
    pieces = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.coalesce("text", F.lit(""))).alias("text"), F.col("role").eqNullSafe("assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    turns = (path.join(messages.select("tree", "id", pieces.alias("pieces")), ["tree", "id"])
             .groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "pieces"))).alias("turns")))
    segments = F.flatten(F.col("turns.pieces"))
    return turns.join(chosen, ["tree", "leaf"]).select(
        "tree.tree", "leaf", F.col("depth").alias("turns"), "mean_score",
        F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("formatted"), segments.alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``, unescaped; a null role reads as empty."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    plain = lambda r: unescape(F.replace(F.replace(r, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
    return F.transform(turns, lambda t: F.struct(
        plain(F.substr(role(t), F.lit(len(TURN) + 1))).alias("role"),
        unescape(F.substr(t, F.length(role(t)) + 2)).alias("text")))


def read_loss_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order and unescaped."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
