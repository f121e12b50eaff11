"""Ordered per-key computations that stay balanced when one key is huge.

Within a key, rows are cut into buckets of a coarse ordering column (for
example the day). A small aggregated table per ``(key, bucket)`` supplies the
totals of all earlier buckets, and a window over ``(key, bucket)`` supplies the
running part within the bucket. One busy key is thus spread over as many
tasks as it has buckets, and every frame is linear (unbounded preceding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _spec(keys: list[str], bucket: str) -> list[str]:
    return keys + [bucket]


def running_max_before(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[Column],
    values: dict[str, Column],
) -> DataFrame:
    """Adds, per ``name`` in ``values``, the greatest value over rows of the
    same key strictly before this row in ``order`` (null when none).

    ``order`` must be a total order within a key that sorts buckets
    consistently (the bucket ascending first)."""
    names = list(values)
    rows = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()]).repartition(*_spec(keys, bucket))
    totals = rows.groupBy(*keys, bucket).agg(*[F.max(f"_v_{n}").alias(f"_b_{n}") for n in names])
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, bucket, *[F.max(f"_b_{n}").over(earlier).alias(f"_p_{n}") for n in names])
    within = Window.partitionBy(*_spec(keys, bucket)).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(prefix, _spec(keys, bucket), "inner")
    out = joined.select(
        "*", *[F.greatest(F.col(f"_p_{n}"), F.max(f"_v_{n}").over(within)).alias(n) for n in names]
    )
    return out.drop(*[f"_v_{n}" for n in names], *[f"_p_{n}" for n in names])


def positions(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[Column],
    name: str = "position",
    copies: str | None = None,
) -> DataFrame:
    """Adds the 1-based position of each row within its key in ``order``.

    ``order`` must be total within a key and sort by ``bucket`` first. Where a
    row stands for several, ``copies`` names their number and the position is
    that of the first."""
    rows = df.repartition(*_spec(keys, bucket)) if keys else df.repartition(bucket)
    size = F.col(copies) if copies else F.lit(1)
    totals = rows.groupBy(*keys, bucket).agg(F.sum(size).alias("_n"))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*_spec(keys, bucket)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(prefix, _spec(keys, bucket), "inner")
    return joined.withColumn(name, (F.col("_before") + F.sum(size).over(within) - size + 1).cast("long")).drop("_before")
