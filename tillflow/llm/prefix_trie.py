"""Which conversations begin alike, as a trie of their turns.

Every turn gets an id of fixed width, so a conversation is a byte string and its
beginnings are that string cut between two ids. Conversations are sorted by these
strings and dealt out in ranges. Each range grows an adaptive radix tree and reads the
trie's nodes off it, at the depths where a turn ends. Only the beginnings that a range
shares with its neighbours need merging; ranges are also cut between equal
conversations, so a very common one is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.hot_keys import spread_join
from tillflow.llm.radix_tree import Node, children_first, insert, shared_length
from tillflow.llm.staging import staged

#: Bytes of a turn's id: a digest of role and text, then the text's length.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: Bytes of the keys and ids of one range.
RANGE_BYTES = 8 << 20

PARTS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, node string, parent string, range int"
)
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_keys(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, key)`` with the ids of each conversation's turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    turn_id = F.concat(F.md5(said.cast("binary")), F.lpad(F.hex(F.char_length(text)), 2 * LENGTH_BYTES, "0"))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("said"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    ids = F.transform(F.array_sort(F.collect_list("said")), lambda t: t.id)
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def range_borders(ranges: DataFrame) -> DataFrame:
    """``(range, before, after)``: how many turns the first key of a range shares with
    the last key before it, and its last key with the next one; -1 at both ends."""

    @F.pandas_udf("int")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None or y is None else shared_length(x, y) // TURN_BYTES for x, y in zip(a, b)], dtype="int32")

    # One row a range.
    order = Window.orderBy("range")
    ends = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    near = ends.select("*", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    return near.select("range", shared("previous", "first").alias("before"), shared("last", "next").alias("after"))


def nodes_of_range(rows: pd.DataFrame) -> pd.DataFrame:
    """The ``PARTS`` of one range.

    Counts leave out what another range counts: a node's text and its place among its
    parent's children count in the first range that has it, and whether it is childless
    shows in the last one. Nodes of several ranges have a ``node`` digest; ``ends`` is
    then the list of ids itself, else its hash."""
    rows = rows.sort_values(["key", "conv_id"])
    before, after, number = int(rows.before.iloc[0]), int(rows.after.iloc[0]), int(rows.range.iloc[0])
    first, last = rows.key.iloc[0], rows.key.iloc[-1]
    first_id, last_id = rows.conv_id.iloc[0], rows.conv_id.iloc[-1]
    root = Node(b"")
    for key, conv_id in zip(rows.key, rows.conv_id):
        insert(root, key, conv_id)
    digests = {}
    for earlier, key, depth in ((True, first, before), (False, last, after)):
        so_far = hashlib.md5()
        for d in range(depth + 1):
            so_far.update(key[(d - 1) * TURN_BYTES : d * TURN_BYTES] if d else b"")
            digests[earlier, d] = so_far.hexdigest()

    out: list[list] = []
    #: What is known of a radix node: ids, the least one, leaves, tokens saved, new
    #: children, the rows of the trie's nodes that still lack their parent, and whether
    #: the range's first and last conversation are below.
    known: dict[int, tuple] = {}
    for node, start in children_first(root):
        below = [known.pop(id(child)) for child in node.children.nodes]
        n = len(node.ids) + sum(k[0] for k in below)
        least = min([*node.ids[:1], *(k[1] for k in below)])
        leaves, saved, new = (sum(k[i] for k in below) for i in (2, 3, 4))
        orphans = [row for k in below for row in k[5]]
        on_first = node.ids[:1] == [first_id] or any(k[6] for k in below)
        on_last = node.ids[-1:] == [last_id] or any(k[7] for k in below)
        end = start + len(node.path)
        ids = node.ids
        # The root ends at depth 0; other paths end a turn at each multiple of its width.
        for depth in range(end // TURN_BYTES, start // TURN_BYTES if node is not root else -1, -1):
            earlier, later = on_first and depth <= before, on_last and depth <= after
            tokens = int.from_bytes(node.path[depth * TURN_BYTES - LENGTH_BYTES - start : depth * TURN_BYTES - start], "big") if depth else 0
            leaves += not orphans and not later
            saved += (n - (not earlier)) * tokens
            digest = digests[earlier, depth] if earlier or later else None
            ends = ",".join(map(str, ids))
            for row in orphans:
                out[row][2], out[row][9] = least, digest
            out.append([
                least, depth, None, n, new, leaves, saved,
                ends if digest else hashlib.sha256(ends.encode()).hexdigest(), digest, None, number,
            ])
            orphans, new, ids = [len(out) - 1], int(not earlier), []
        known[id(node)] = (n, least, leaves, saved, new, orphans, on_first, on_last)
    table = pd.DataFrame(out, columns=[c.split()[0] for c in PARTS.split(", ")])
    return table.astype({"parent_conv_id": "Int64"})


def hash_lists(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(node, ends_sha256)`` from lists of ids that come in order, in parts."""
    node, digest, empty = None, None, True
    for rows in parts:
        done = []
        for name, ends in zip(rows.node, rows.ends):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest, empty = name, hashlib.sha256(), True
            if ends:
                digest.update(ends.encode() if empty else b"," + ends.encode())
                empty = False
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``
    (``conv_id, turn, role, text``), from none of their turns to all.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``depth``
    the number of turns, ``parent_conv_id`` the ``conv_id`` of the beginning one turn
    shorter. ``n_leaves`` and ``saved_tokens`` add up the beginnings that go on from
    here, this one included: those that no conversation continues, and the characters
    of last turns that need no second reading. ``ends_sha256`` is the hash of the ids
    of the conversations that say no more, in order.

    ``conv_ids`` adds conversations that may have no turns. NULL roles and texts count
    as empty and a NULL ``turn`` comes first; rows with the same ``turn`` are all kept,
    in an order that depends on what they say. Rows without a ``conv_id`` are left out.
    An empty table has no nodes. The ids of one conversation's turns must fit in a task;
    its texts need not."""
    keys = staged(conversation_keys(turns, conv_ids), "conversation-keys")
    size = keys.agg(F.coalesce(F.sum(F.octet_length("key") + 16), F.lit(0))).first()[0]
    ranges = staged(
        keys.repartitionByRange(max(1, -(-size // RANGE_BYTES)), "key", "conv_id").withColumn("range", F.spark_partition_id()),
        "conversation-ranges",
    )
    parts = staged(
        ranges.join(F.broadcast(range_borders(ranges)), "range").groupBy("range").applyInPandas(nodes_of_range, PARTS), "trie-parts"
    )
    cut = parts.where(F.col("node").isNotNull())
    lists = cut.select("node", "range", "ends").repartition("node").sortWithinPartitions("node", "range")
    whole = staged(
        cut.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"),
            *[F.sum(c).alias(c) for c in TOTALS],
        ).join(lists.mapInPandas(hash_lists, "node string, ends_sha256 string"), "node"), "trie-cut-nodes"
    )
    nodes = parts.where(F.col("node").isNull()).withColumnRenamed("ends", "ends_sha256").drop("node", "range").unionByName(
        whole.drop("node"), allowMissingColumns=True
    )
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("cut_parent"))
    return spread_join(staged(nodes, "trie-nodes"), parents, "parent").select(
        "conv_id", "depth", F.coalesce("cut_parent", "parent_conv_id").alias("parent_conv_id"), *TOTALS, "ends_sha256"
    )
