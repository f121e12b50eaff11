"""Keyed upserts of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(updates: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the update with the greatest ``version`` (exact
    repeats collapse). A partial aggregate, so a hot key costs one row per
    task before the shuffle."""
    cols = [c for c in updates.columns if c != version]
    best = updates.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in cols if c != key]), F.struct(version, *[c for c in cols if c != key])).alias("_u")
    )
    return best.select(key, "_u.*")


def upsert(current: DataFrame, updates: DataFrame, key: str = "id", version: str = "changed_at") -> DataFrame:
    """``current`` with every key of ``updates`` inserted or replaced by its
    latest update. Idempotent: upserting the same updates again changes
    nothing."""
    latest = latest_by_key(updates, key, version).select(*current.columns)
    kept = current.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)
