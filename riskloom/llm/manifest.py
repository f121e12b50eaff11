"""A Merkle manifest of a table, with a short proof for every row.

Rows are the leaves of binary trees of SHA-256 digests, one tree per group, and
the trees' roots are the leaves of one more tree. Builders take aligned blocks of
leaves and append each node to a log when it is complete, which is postorder. The
sizes of the subtrees before a node give its place in the log, so the siblings that
prove a row are read by address.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

#: A builder's block holds 2 to this power leaves; larger trees are built in tiers.
LEVELS = 12
#: Characters of a digest.
HEX = 64


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each as its UTF-8 length, a colon and its text, or
    ``-`` for null, so no two different rows have the same input."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def combined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves`` up to ``levels`` above them, in order of
    completion. A node without a right neighbour is hashed alone."""
    log: list[str] = []
    waiting: list[str | None] = [None] * levels

    def add(node: str, level: int) -> None:
        log.append(node)
        if level < levels:
            left, waiting[level] = waiting[level], None
            if left is None:
                waiting[level] = node
            else:
                add(combined(left, node), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        left, waiting[level] = waiting[level], None
        if left is not None:
            add(combined(left), level + 1)
    return log


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree of so many leaves holds node ``index`` of ``level``:
    after the nodes of all leaves before its own, at the end of its own subtree."""
    start = index << level
    own = min(leaves - start, 1 << level)
    before = 2 * start - start.bit_count()
    return before + sum(-(-own >> i) for i in range(level + 1)) - 1


def numbered(df: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``df`` with ``at``, a row's place in its tree from 0 on, and ``size``, the tree's
    number of rows. Rows are sorted by range; only counts per range meet in a window."""
    sorted_rows = df.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = stored(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_row", 33).alias("_part")
    runs = rows.groupBy(tree, part).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "_part", F.col("_first") - before, F.sum("_n").over(whole)).toDF(tree, "_part", "_from", "size")
    return (
        rows.withColumn("_part", part).join(runs, [tree, "_part"])
        .withColumn("at", F.col("_row") - F.col("_from")).drop("_row", "_part", "_from")
    )


def height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def with_proofs(rows: DataFrame, tree: str, digest: str) -> DataFrame:
    """``rows`` (numbered, with the ``digest`` of each leaf) with ``top``, the root of their
    tree, and ``lefts`` and ``rights``: per level, upwards, the sibling's digest on the
    side where it stands, and empty texts elsewhere."""
    kind = rows.schema[tree].dataType.simpleString()
    most = rows.agg(F.max("size")).first()[0] or 1
    nodes = rows.select(tree, "at", "size", F.col(digest).alias("digest"))
    tiers = []
    for _ in range(max(1, -(-height(most) // LEVELS))):
        nodes = nodes.withColumn("block", F.shiftright("at", LEVELS))

        def build(block: pd.DataFrame) -> pd.DataFrame:
            log = completion_log(block.sort_values("at")["digest"].tolist(), min(LEVELS, height(int(block["size"].iloc[0]))))
            return pd.DataFrame({tree: block[tree].iloc[:1], "block": block["block"].iloc[:1], "size": block["size"].iloc[:1], "log": ["".join(log)]})

        logs = stored(nodes.groupBy(tree, "block").applyInPandas(build, f"`{tree}` {kind}, block long, size long, log string"), "manifest-log")
        tiers.append((nodes, logs))
        nodes = logs.select(
            tree, F.col("block").alias("at"), F.ceil(F.col("size") / 2**LEVELS).alias("size"), F.substring("log", -HEX, HEX).alias("digest")
        )

    above = nodes.select(tree, F.col("at").alias("block"), F.col("digest").alias("top"), *(F.array().cast("array<string>").alias(x) for x in ("lefts", "rights")))
    for nodes, logs in reversed(tiers):
        own = nodes.groupBy(tree, "block").cogroup(logs.groupBy(tree, "block")).applyInPandas(
            siblings(tree), f"`{tree}` {kind}, block long, at long, lefts array<string>, rights array<string>"
        )
        upper = above.withColumnsRenamed({"lefts": "_lefts", "rights": "_rights"})
        above = own.join(upper, [tree, "block"]).select(
            tree, F.col("at").alias("block"), "top", F.concat("lefts", "_lefts").alias("lefts"), F.concat("rights", "_rights").alias("rights")
        )
    return rows.join(above.withColumnRenamed("block", "at"), [tree, "at"])


def siblings(tree: str):
    """A function that reads the siblings of a block's leaves from the block's log."""

    def read(leaves: pd.DataFrame, logs: pd.DataFrame) -> pd.DataFrame:
        log, size = logs["log"].iloc[0], int(logs["size"].iloc[0])
        levels, own = min(LEVELS, height(size)), len(leaves)
        sides: tuple[list[list[str]], list[list[str]]] = ([], [])
        for at in (leaves["at"] % (1 << LEVELS)).tolist():
            lefts, rights = [""] * levels, [""] * levels
            for level in range(levels):
                other = at >> level ^ 1
                if other << level < own:
                    start = HEX * place(level, other, own)
                    (rights if other & 1 else lefts)[level] = log[start : start + HEX]
            sides[0].append(lefts)
            sides[1].append(rights)
        return pd.DataFrame({tree: leaves[tree], "block": leaves["block"], "at": leaves["at"], "lefts": sides[0], "rights": sides[1]})

    return read


def manifest(df: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``df`` with ``subroot`` (the root over the rows of its ``group``), ``root`` (over all
    groups' subroots) and the proof that leads there, ``lefts`` and ``rights``.

    ``digest`` names the rows' own digests (see ``row_digest``). Leaves ascend by ``key``,
    equal keys by digest; groups ascend as text by their UTF-8 bytes, null first.
    Repeated rows are leaves of their own; a table of one row has that row's digest
    as root and an empty proof; an empty table gives an empty table.
    """
    own = {name: f"_own_{i}" for i, name in enumerate(df.columns)}
    given = df.withColumnsRenamed(own)
    tree = F.coalesce(F.concat(F.lit("="), F.col(own[group]).cast("string")), F.lit("")).alias("tree")
    leaves = numbered(given.select("*", tree), "tree", list(dict.fromkeys([own[key], own[digest]])))
    proofs = stored(with_proofs(leaves, "tree", own[digest]), "group-proofs")
    tops = proofs.where("at = 0").select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("top").alias("subroot"))
    upper = with_proofs(numbered(tops, "all", ["name"]), "all", "subroot").select(
        F.col("name").alias("tree"), "subroot", F.col("top").alias("root"), F.col("lefts").alias("_lefts"), F.col("rights").alias("_rights")
    )
    return proofs.join(upper, "tree").select(
        *(F.col(f"`{new}`").alias(name) for name, new in own.items()),
        "subroot",
        "root",
        F.concat("lefts", "_lefts").alias("lefts"),
        F.concat("rights", "_rights").alias("rights"),
    )


def folded(digest: str | Column, lefts: str = "lefts", rights: str = "rights") -> Column:
    """The root that a row's digest and its proof lead to. It equals the manifest's root
    exactly when the row is the one that the manifest was built from."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(F.arrays_zip(F.col(lefts).alias("l"), F.col(rights).alias("r")), start, lambda node, side: F.sha2(F.concat(side["l"], node, side["r"]), 256))


def proof_digest(lefts: str = "lefts", rights: str = "rights") -> Column:
    """SHA-256 over a proof's siblings, upwards."""
    return F.sha2(F.array_join(F.zip_with(lefts, rights, lambda x, y: F.concat(x, y)), ""), 256)
