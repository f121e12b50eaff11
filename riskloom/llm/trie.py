"""A prefix trie over conversations: which openings are shared, and what sharing saves.

Conversations lie in suffix containers under the heads of the trie. A container that
holds too many of them bursts: each conversation moves on to the container of its next
turn. The containers that remain are small enough for one task each; sorted by
turns, their conversations are swept once, and each sweep writes the nodes below a head.
The few heads that burst are added up from what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: Different conversations that a container may hold.
CONTAINER = 10_000
#: Characters that stand for a turn in a path: 32 of its digest, 12 for its number of words.
TURN = 44
#: Conversation ids of one path that are written together.
ID_RANGE = 65_536

_EMPTY = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(df: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` with its turns as one ``path`` of ``TURN`` characters each."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    words = F.lpad(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("string"), TURN - 32, "0")
    turns = df.where("conv_id is not null").select("conv_id", "turn", F.concat(digest, words).alias("_turn"))
    if ids is not None:
        turns = turns.unionByName(ids.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    # collect_list leaves out nulls, so an id alone gives the empty path.
    step = F.when(F.col("_turn").isNotNull(), F.struct("turn", "_turn"))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(step)), lambda x: x["_turn"]), "").alias("path")
    )


def prefix(depth: int | Column, path: str = "path") -> Column:
    return F.substring(path, 1, depth * TURN) if isinstance(depth, int) else F.substr(F.col(path), F.lit(1), depth * TURN)


def containers(paths: DataFrame) -> tuple[DataFrame, int]:
    """Copies of a conversation as one row (``path``, ``part`` of its ids, ``ids``, ``n``,
    ``least``) with the ``depth`` of the head that it lies under, and the depth of the
    deepest head that burst."""
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    held = paths.groupBy("path", part).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("least"),
    )
    turns = F.length("path") / TURN
    held = stored(held.withColumn("depth", F.least(turns, F.lit(1)).cast("int")), "containers")
    depth = 1
    while True:
        # Only a conversation that goes on can move; one that ends at its head stays.
        moving = held.where((F.col("depth") == depth) & (turns > depth))
        full = moving.groupBy(prefix(depth).alias("head")).count().where(F.col("count") > CONTAINER).select("head")
        if full.isEmpty():
            return held, depth - 1
        burst = held.join(full, (F.col("depth") == depth) & (prefix(depth) == F.col("head")), "left")
        goes_on = F.col("head").isNotNull() & (turns > depth)
        held = stored(
            burst.select(*(c for c in held.columns if c != "depth"), F.when(goes_on, depth + 1).otherwise(F.col("depth")).alias("depth")), "containers"
        )
        depth += 1


class Node:
    """An open node of a sweep: what its finished children and own copies add up to."""

    def __init__(self, depth: int):
        self.depth, self.n, self.least = depth, 0, None
        self.children = self.leaves = self.saved = 0
        self.ends = None
        self.waiting: list[list] = []

    def end(self, ids: str, n: int, least: int) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())
        self.add(n, least)

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose rows arrive in order of path and part. The top node of
    each container carries its ``path``, as its parent is not known here."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "path"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    stack: list[Node] = []
    done: list[list] = []
    before = ""

    def close() -> None:
        node = stack.pop()
        words = int(before[node.depth * TURN - TURN + 32 : node.depth * TURN] or 0) if node.depth else 0
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * words
        ends = node.ends.hexdigest() if node.ends else _EMPTY
        row = [node.least, node.depth, None, node.n, node.children, leaves, saved, ends, None]
        for child in node.waiting:
            child[2] = node.least
        done.extend(node.waiting)
        if stack:
            above = stack[-1]
            above.add(node.n, node.least)
            above.children += 1
            above.leaves += leaves
            above.saved += saved
            above.waiting.append(row)
        else:
            row[-1] = before[: node.depth * TURN]
            done.append(row)

    def rows() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), kinds)], names=names)
        done.clear()
        return made

    for batch in batches:
        for path, top, ids, n, least in zip(*(batch.column(c).to_pylist() for c in ("path", "depth", "ids", "n", "least"))):
            last, shared = len(path) // TURN, 0
            while shared < last and path[shared * TURN : shared * TURN + TURN] == before[shared * TURN : shared * TURN + TURN]:
                shared += 1
            # Another container begins where the shared turns end above its head.
            while stack and (stack[-1].depth > shared or stack[0].depth > shared or stack[0].depth != top):
                close()
            before = path
            for depth in range(stack[-1].depth + 1 if stack else top, last + 1):
                stack.append(Node(depth))
            stack[-1].end(ids, n, least)
        if len(done) > 10_000:
            yield rows()
    while stack:
        close()
    if done:
        yield rows()


def prefix_trie(df: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over all conversations (rows of ``conv_id``, ``turn``, ``role``,
    ``text``): every different sequence of first turns, from the empty one on.

    Per node: ``conv_id``, the smallest of the conversations that begin with it;
    ``depth`` in turns; ``parent_conv_id`` (null at the root); ``n_convs``; ``n_children``;
    ``n_leaves`` below it, itself included when childless; ``saved_tokens``, the words
    that need not be processed again when each node of its subtree is kept; and
    ``ends_sha256`` over the ids of conversations that end with it.

    Turns are ordered by ``turn``, null first, ties by content; null roles and texts are
    empty; repeated rows are repeated turns. ``ids`` may add ids of conversations without a
    turn. Rows without a ``conv_id`` belong to no conversation and are left out; other
    columns are ignored; an empty table has no node.
    """
    held, deepest = containers(conversation_paths(df, ids))
    dealt = held.repartition(prefix(F.col("depth"))).sortWithinPartitions("path", "part")
    swept = stored(dealt.select("path", "depth", "ids", "n", "least").mapInArrow(sweep, f"{_NODE}, path string"), "trie-nodes")
    tops = swept.where("path is not null")
    nodes = swept.where("path is null").drop("path")

    # A head that burst is the sum of the tops below it and of its own copies.
    below = tops.where(F.col("depth") == deepest + 1)
    for depth in range(deepest, -1, -1):
        level = tops.where(F.col("depth") == depth)
        inner = below.select(prefix(depth).alias("path"), F.lit(1).alias("child"), "conv_id", "n_convs", "n_leaves", "saved_tokens")
        heads = inner.select("path").distinct()
        own = level if depth == 0 else level.join(heads, "path", "left_semi")
        parts = inner.unionByName(own.select("path", "conv_id", "n_convs", "ends_sha256"), allowMissingColumns=True)
        words = F.coalesce(F.substring("path", -(TURN - 32), TURN - 32).try_cast("long"), F.lit(0))
        burst = stored(
            parts.groupBy("path").agg(
                F.min("conv_id").alias("conv_id"),
                F.sum("n_convs").alias("n_convs"),
                F.count("child").alias("n_children"),
                F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
                F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
                F.coalesce(F.max("ends_sha256"), F.lit(_EMPTY)).alias("ends_sha256"),
            )
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * words)
            .withColumn("depth", F.lit(depth).cast("long"))
            .withColumn("parent_conv_id", F.lit(None).cast("long")),
            "trie-heads",
        )
        parents = burst.select(F.col("path").alias("_head"), F.col("conv_id").alias("_parent"))
        placed = below.join(parents, prefix(depth) == F.col("_head")).withColumn("parent_conv_id", F.col("_parent"))
        nodes = nodes.unionByName(placed.select(*nodes.columns))
        below = burst if depth == 0 else burst.unionByName(level.join(heads, "path", "left_anti"))
    return nodes.unionByName(below.select(*nodes.columns))
