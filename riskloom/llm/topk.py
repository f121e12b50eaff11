"""Exact top-k inner-product search over an index of pivots and distances.

Every vector is keyed by its nearest pivot and its distance from it. A query
meets a pivot's vectors annulus by annulus, nearest distance first; by the
triangle inequality an annulus whose distances lie far from the query's own
holds nothing near it, so the search passes over all annuli that cannot beat
the query's k-th best score so far.

Distances serve inner products after one more coordinate is added that gives
all vectors the same length: the nearest is then the one of the highest score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.llm.vectors import bounded_sample, matrix, usable_vectors

PIVOTS = 16
#: Rows that the pivots and the first score bounds are drawn from.
SAMPLE_ROWS = 4096
#: Vectors, and queries, that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4096
#: Vectors of one annulus.
ANNULUS = 1024
#: Inner products up to here are whole numbers in double precision.
EXACT = 2.0**53


def quantised(df: DataFrame, scale: int = 64, vector: str = "embedding") -> DataFrame:
    """Usable vectors with each component x turned into ``floor(scale * x)``."""
    return usable_vectors(df, vector).withColumn(
        vector, F.transform(vector, lambda x: _floor(x.cast("double") * scale))
    )


def _floor(x: Column) -> Column:
    """Floor that stays a double, whatever its size."""
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held within 64 bits."""
    if not len(rows) or np.sqrt((queries**2).sum(1).max() * (rows**2).sum(1).max()) < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in rows]
    limit = 2**63 - 1
    return np.array(
        [[max(-limit, min(limit, sum(int(a) * b for a, b in zip(q, row)))) for row in whole] for q in queries], dtype=np.int64
    )


class Pivots:
    """Pivot vectors, and distances from them after equalising all lengths."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.vectors = pivots
        self.extra = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def distances(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        norms = (rows**2).sum(1)
        extra = np.zeros(len(rows)) if query else np.sqrt(np.maximum(self.longest - norms, 0))
        lengths = norms if query else np.full(len(rows), self.longest)
        squares = lengths[:, None] + self.longest - 2 * (rows @ self.vectors.T + extra[:, None] * self.extra)
        return np.sqrt(np.maximum(squares, 0))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest integer inner product for every row of
    ``vectors`` (whole-number components) where ``is_query`` holds, the query's own row left
    out: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Equal scores rank by smaller key. Fewer than ``k`` other rows give fewer
    ranks, an empty table none. Rows must be usable (see ``usable_vectors``) and have a
    key. A key of several rows is one query, by the smallest of its vectors; as
    neighbours, each of its rows takes a rank.
    """
    rows = stored(vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("q")), "search-vectors")
    found = rows.agg(
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count("*"), F.count_if("q")
    ).first()
    longest, n_rows, n_queries = found[0] or 0.0, found[1], found[2]
    sample = bounded_sample(rows, "id", ["id", "v"], SAMPLE_ROWS)
    sample_ids = sample.column("id").to_numpy()
    sample_rows = matrix(sample.column("v").combine_chunks())
    pivots = Pivots(sample_rows[:PIVOTS], longest)
    parts, groups = -(-n_rows // BLOCK_ROWS // PIVOTS) + 1, -(-n_queries // BLOCK_QUERIES)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the nearest pivot and the distance from it."""
        for batch in batches:
            away = pivots.distances(matrix(batch.column("v")))
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])],
                names=["id", "v", "pivot", "away"],
            )

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds a score that the query's k-th best is sure to reach."""
        for batch in batches:
            ids, queries = batch.column("id").to_numpy(), matrix(batch.column("v"))
            got = scores(queries, sample_rows).astype(np.float64)
            got[ids[:, None] == sample_ids] = -np.inf
            least = np.partition(got, -k, axis=1)[:, -k] if got.shape[1] >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(least)], names=["id", "v", "least"])

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(groups, 1))).cast("int").alias("group")
    index = rows.select("id", "v").mapInArrow(near, "id long, v array<double>, pivot int, away double")
    asked = rows.where("q").groupBy("id").agg(F.min("v").alias("v")).mapInArrow(bound, "id long, v array<double>, least double")
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for name, n in (("group", max(groups, 1)), ("pivot", PIVOTS), ("part", parts))]
    index = index.select("id", "v", "away", "pivot", part, every[0])
    asked = asked.select("*", group).select("*", every[1]).select("*", every[2])

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return annulus_search(asked, held, pivots, k)

    keys = ["group", "pivot", "part"]
    hits = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def annulus_search(asked: pd.DataFrame, held: pd.DataFrame, pivots: Pivots, k: int) -> pd.DataFrame:
    """Every hit among one pivot's vectors that may belong to a query's best ``k``."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if not len(asked) or not len(held):
        return empty
    pivot = int(held["pivot"].iloc[0])
    held = held.sort_values("away")
    ids, away, rows = held["id"].to_numpy(), held["away"].to_numpy(), np.stack(held["v"].to_numpy())
    names, queries, least = asked["id"].to_numpy(), np.stack(asked["v"].to_numpy()), asked["least"].to_numpy().copy()
    own = pivots.distances(queries, query=True)[:, pivot]
    reach = (queries**2).sum(1) + pivots.longest
    slack = 1e-9 * (reach + 1)
    starts = np.arange(0, len(rows), ANNULUS)
    inner, outer = away[starts], away[np.minimum(starts + ANNULUS, len(rows)) - 1]
    gaps = np.maximum(0, np.maximum(own[:, None] - outer, inner - own[:, None]))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in np.argsort(gaps.min(0), kind="stable"):
        may = np.flatnonzero((reach - gaps[:, at] ** 2) / 2 + slack >= least)
        if not len(may):
            continue
        ring = slice(starts[at], starts[at] + ANNULUS)
        got = scores(queries[may], rows[ring])
        other = names[may][:, None] != ids[ring]
        if got.shape[1] > k:
            ranked = np.where(other, got, np.iinfo(np.int64).min)
            least[may] = np.maximum(least[may], np.partition(ranked, -k, axis=1)[:, -k])
        q, r = np.nonzero(other & (got >= least[may][:, None]))
        found.append((may[q], ids[ring][r], got[q, r]))
    if not found:
        return empty
    query, row, score = (np.concatenate(x) for x in zip(*found))
    still = score >= least[query]
    return pd.DataFrame({"query_id": names[query[still]], "vec_id": row[still], "score": score[still]})
