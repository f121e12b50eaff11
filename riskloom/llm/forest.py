"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction; vectors
near a split go to both sides. Only vectors that share a leaf are compared, by
their exact cosine. A pair that one tree separates meets in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.operators.components import connected_components
from riskloom.llm.vectors import bounded_sample, matrix, usable_vectors

TREES = 12
#: How near a split a unit vector's projection must be to go to both sides.
SPILL = 0.01
#: Vectors a leaf should hold, and those that one task compares at once.
LEAF_ROWS, BLOCK_ROWS = 512, 2048
#: Vectors that the splits are placed by.
SAMPLE_ROWS = 20_000
SEED = 11


class Tree:
    """Random splits: one direction per level, one threshold per node."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        random = np.random.default_rng([SEED, seed])
        directions = random.standard_normal((depth, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        self.thresholds = np.full(2**depth, np.inf)
        places = sample @ self.directions.T
        nodes = [(1, np.arange(len(sample)))]
        while nodes:
            node, rows = nodes.pop()
            level = node.bit_length() - 1
            if level == depth or len(rows) < 8:
                continue
            at = self.thresholds[node] = self.split(np.sort(places[rows, level]))
            right = places[rows, level] >= at
            nodes += [(2 * node, rows[~right]), (2 * node + 1, rows[right])]

    @staticmethod
    def split(places: np.ndarray) -> float:
        """Among the middle half of the places the one with the fewest others
        near it; none (infinity) where most vectors would go to both sides."""
        tried = places[np.linspace(len(places) // 4, 3 * len(places) // 4, 9).astype(int)]
        near = np.searchsorted(places, tried + SPILL) - np.searchsorted(places, tried - SPILL)
        # Between equally free places the most central one keeps the tree even.
        best = min(range(9), key=lambda i: (near[i] > 1.2 * near.min(), abs(i - 4)))
        return tried[best] if near[best] <= len(places) / 2 else np.inf

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and leaf, several for rows near a split."""
        places = rows @ self.directions.T
        which, node = np.arange(len(rows)), np.ones(len(rows), dtype=np.int64)
        for level in range(len(self.directions)):
            at, own = self.thresholds[node], places[which, level]
            left, right = own < at + SPILL, own >= at - SPILL
            which = np.concatenate([which[left], which[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        return which, node


def near_vectors(df: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``df``: its key, ``n_links`` (other vectors found with
    a cosine of ``least`` or more), ``component_id`` (smallest key reachable over links,
    itself included) and ``kept`` (whether that is its own key).

    Null, incomplete, zero and odd-length vectors link with nothing. Equal
    vectors are compared as one and counted as many. Repeated keys each get a
    row; other columns are ignored; an empty table gives an empty table.
    """
    x = F.col(vector)
    long_enough = F.exists(x, lambda v: v != 0)
    rows = stored(
        usable_vectors(df, vector).where(long_enough).select(
            F.col(key).alias("id"), x.alias("v"), F.xxhash64(x).alias("h1"), F.xxhash64(F.reverse(x)).alias("h2")
        ),
        "usable-vectors",
    )
    classes = stored(rows.groupBy("h1", "h2").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("v").alias("v")), "vector-classes")
    links = stored(leaf_links(classes, least), "vector-links")
    tied = connected_components(links.where("tie < node").select(F.col("node").alias("a"), F.col("tie").alias("b")))
    counted = (
        classes.select("h1", "h2", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(tied, "node", "left")
        .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = rows.join(counted, ["h1", "h2"]).select(F.col("id").alias(key), "n_links", "component_id")
    alone = df.select(key).join(rows.select(F.col("id").alias(key)), key, "left_anti")
    return linked.unionByName(
        alone.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    ).select(key, "n_links", "component_id", F.col("component_id").eqNullSafe(F.col(key)).alias("kept"))


def leaf_links(classes: DataFrame, least: float) -> DataFrame:
    """``node``, ``tie`` and ``links`` from every leaf that holds near vectors.

    ``links`` counts the vectors near ``node``, each pair in one leaf only;
    ``tie`` is the smallest node reachable inside the leaf, so a leaf returns
    no more rows than it holds.
    """
    total = classes.count()
    sample = unit(matrix(bounded_sample(classes, "node", ["v"], SAMPLE_ROWS).column("v").combine_chunks()))
    depth = max(0, min(int(np.ceil(np.log2(max(total, 1) / LEAF_ROWS))), int(np.log2(max(len(sample), 8) / 8))))
    trees = [Tree(sample, depth, i) for i in range(TREES)] if depth and len(sample) else []

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix(batch.column("v")))
            found = [(which, node + (i << depth + 1)) for i, tree in enumerate(trees) for which, node in [tree.leaves(rows)]]
            which, leaf = (np.concatenate(x) for x in zip(*found)) if found else (np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64))
            order = np.lexsort([leaf, which])
            ends = np.searchsorted(which[order], np.arange(len(rows) + 1)).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "copies", "v")), leaves], names=["node", "copies", "v", "leaves"])

    kind = classes.schema["v"].dataType.simpleString()
    grown = stored(
        classes.select("node", "copies", "v").mapInArrow(grow, f"node long, copies long, v {kind}, leaves array<long>"), "vector-leaves"
    )
    members = grown.select("*", F.explode("leaves").alias("leaf"))
    sizes = grown.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
    # A leaf too large for one task is compared block against block.
    blocks = members.join(sizes.where("count > 1"), "leaf").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        blocks.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "copies", "v", "leaves", "leaf", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_leaf(rows, least)

    return dealt.groupBy("leaf", "low", "high").applyInPandas(compare, "node long, tie long, links long")


def unit(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows
    scaled = rows / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def compare_leaf(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links inside one leaf, or between two blocks of it."""
    rows = rows.sort_values("node")
    leaf, low, high = (int(rows[c].iloc[0]) for c in ("leaf", "low", "high"))
    vectors = unit(np.stack(rows["v"].to_numpy()).astype(np.float64))
    near = vectors @ vectors.T >= least
    np.fill_diagonal(near, False)
    if low != high:
        near &= rows["own"].to_numpy()[:, None] != rows["own"].to_numpy()
    linked = np.flatnonzero(near.any(1))
    near = near[np.ix_(linked, linked)]
    nodes, copies = rows["node"].to_numpy()[linked], rows["copies"].to_numpy()[linked]
    # Leaves before this one that several of these vectors share: pairs in them are counted there.
    earlier = [x[x < leaf] for x in rows["leaves"].to_numpy()[linked]]
    shared, held = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_counts=True)
    shared = shared[held > 1]
    member = np.zeros((len(linked), len(shared)), dtype=bool)
    for i, x in enumerate(earlier):
        member[i, np.searchsorted(shared, x[np.isin(x, shared)])] = True
    member = np.packbits(member, axis=1)
    links, tie = np.zeros(len(linked), dtype=np.int64), np.full(len(linked), -1)
    for i in range(len(linked)):
        others = np.flatnonzero(near[i])
        links[i] = copies[others[~(member[others] & member[i]).any(axis=1)]].sum()
        if tie[i] < 0:  # nodes are sorted, so a search from the first finds its whole group
            tie[i], open_ = i, [i]
            while open_:
                new = np.flatnonzero(near[open_.pop()] & (tie < 0))
                tie[new] = i
                open_ += new.tolist()
    return pd.DataFrame({"node": nodes, "tie": nodes[tie] if len(nodes) else nodes, "links": links})
