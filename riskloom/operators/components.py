"""Connected components of a link table that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``links`` (columns ``a`` and ``b`` of one type with an order) except each
    component's smallest.

    Alternates two steps until no link changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links never
    outnumber the given ones and end as stars around the smallest nodes. Each
    round is written below the checkpoint folder; the driver sees only a count
    and a checksum.
    """
    now = stored(_ordered(links), "links")
    state = _checksum(now)
    while True:
        now = stored(_small_star(_large_star(now)), "links")
        before, state = state, _checksum(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    handed = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(handed.unionByName(least.select("a", F.col("least").alias("b"))))


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
