"""Chat training texts from trees of replies.

A tree's branches are its root-to-leaf paths. Iterated self-joins, each doubling
the distance they reach, add up the scores from every leaf to its root; the best
leaf's path is then collected the same way and written as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.staging import staged

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def replies_in_order(rows: DataFrame, tree: str, position: str) -> DataFrame:
    """Messages of linear conversations: each row answers the one before it.

    Rows of one ``tree`` are ordered by ``position``, then role and text, so rows
    with equal positions, and repeated rows, follow each other."""
    order = Window.partitionBy(tree).orderBy(F.col(position).asc_nulls_first(), "role", "text")
    return rows.select(
        F.col(tree).alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text"
    ).withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame) -> DataFrame:
    """``(tree, id, depth)`` of the messages on each tree's best branch.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``; a message whose
    parent is NULL or absent is a root. A branch's rank is the sum of its scores,
    ties going to the smaller leaf id. Replies in a circle reach no root and
    belong to no branch."""
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    same_tree = F.col("m.tree").eqNullSafe(F.col("k.tree"))
    linked = messages.alias("m").join(known.alias("k"), same_tree & (F.col("m.parent") == F.col("k.parent")), "left")
    start = linked.select("m.tree", "m.id", F.when(F.col("k.there"), F.col("m.parent")).alias("up"),
                          F.coalesce("m.score", F.lit(0.0)).alias("total"))
    jumps = [staged(start, "replies")]
    most = jumps[0].count()
    while 2 ** (len(jumps) - 1) <= most and not jumps[-1].where("up is not null").isEmpty():
        # Messages that have reached their root are kept as they are.
        a, b = jumps[-1].where("up is not null").alias("a"), jumps[-1].alias("b")
        further = a.join(b, F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.up") == F.col("b.id")), "left")
        further = further.select(
            "a.tree", "a.id", F.col("b.up").alias("up"), (F.col("a.total") + F.coalesce("b.total", F.lit(0.0))).alias("total")
        )
        jumps.append(staged(jumps[-1].where("up is null").union(further), "replies"))
    parents = jumps[0].select("tree", F.col("up").alias("id")).where("id is not null").distinct()
    rooted = jumps[-1].where("up is null").alias("a")
    leaves = rooted.join(
        parents.alias("b"), F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.id") == F.col("b.id")), "left_anti"
    )
    path = leaves.groupBy("tree").agg(F.max_by("id", F.struct("total", -F.col("id"))).alias("id"))
    path = path.select("tree", "id", F.lit(0).cast("long").alias("height"))
    for step, jump in enumerate(jumps[:-1]):
        a, b = path.alias("a"), jump.alias("b")
        above = a.join(b, F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.id") == F.col("b.id"))).where("b.up is not null")
        path = staged(path.union(above.select("a.tree", "b.up", F.col("a.height") + 2**step)), "path")
    return path.select("tree", "id", (-F.col("height")).alias("depth"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``(tree, formatted, segments)``: each tree's best branch as one training text.

    ``segments`` cuts the text into runs with a ``loss`` flag, which is set on
    what the assistant says. Control strings inside texts are escaped, and roles
    are percent-encoded, so the turns can be read back. NULL roles and texts count
    as empty; an empty table gives an empty result."""
    path = best_paths(messages)
    a, b = messages.alias("a"), path.alias("b")
    said = a.join(b, F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.id") == F.col("b.id"))).select(
        "a.tree", "b.depth", F.coalesce("a.role", F.lit("")).alias("role"), F.coalesce("a.text", F.lit("")).alias("text")
    )
    turns = F.transform(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))),
        lambda t: F.array(
            F.struct(F.concat(F.lit(TURN_START), F.url_encode(t.role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t.text).alias("text"), (t.role == "assistant").alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return said.groupBy("tree").agg(F.flatten(turns).alias("segments")).select(
        "tree", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns that a formatted conversation was written from."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.position(F.lit("\n"), p) + 1)).alias("text"),
        ),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """One row per formatted conversation with digests of what it reads back as:
    ``tree, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    read = format_conversations(messages).select(
        "tree",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text)), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "tree", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
