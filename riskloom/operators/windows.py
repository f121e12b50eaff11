"""Point-in-time trailing window statistics that stay balanced under skew.

For every probe at time ``t`` of key ``k`` and every look-back ``w`` this
computes the count and the exact decimal sum of points of ``k`` with time in
``[t - w, t)``.

A plain ``rangeBetween`` window partitions by key alone, so one busy account is
one task, and Spark re-aggregates a sliding frame row by row. Here instead:

* ``C(t) = #points before t`` is a running total, and the window is
  ``C(t) - C(t - w)``. ``C(t - w)`` is read off a copy of every point shifted
  forward by ``w``: a point at ``x`` is before ``t - w`` exactly when its
  shifted copy ``x + w`` is before ``t``.
* Running totals are computed per ``(key, time bucket)`` partition, ordered by
  time with an unbounded-preceding frame (linear), and each bucket adds the
  totals of all earlier buckets of its key, taken from a small aggregated
  table. A hot key is thus spread over as many tasks as it has buckets. Only
  busy keys (see ``with_bucket_width``) are cut into buckets. All others stay
  whole, so their shifted copies are made after the shuffle, not before.

Rows at exactly ``t`` never count, so equal instants never see each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KIND = "_kind"
TSHIFT = "_t"
BUCKET = "_bucket"
PROBE_KIND = -1
WIDTH = "_bucket_seconds"
WHOLE = "_whole"
DAY = 86_400
MINUTE = 60
#: Rows of one key that stay together in one task.
WHOLE_ROWS = 250_000
#: Rows of one key from which a day may be too much for one task.
TASK_ROWS = 5_000_000


def with_bucket_width(rows: DataFrame, key: str, points: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with the bucket width of their key: a minute for keys with more
    than ``task_rows`` rows in ``points``, a day for all others. ``_whole`` marks
    keys with up to ``WHOLE_ROWS`` rows, which need no buckets. There are at most
    ``points / WHOLE_ROWS`` others, few enough to broadcast."""
    busy = points.groupBy(F.col(key).alias("_busy_key")).agg(F.count(F.lit(1)).alias("_n"))
    busy = busy.where(F.col("_n") > min(task_rows, WHOLE_ROWS))
    joined = rows.join(F.broadcast(busy), F.col(key) == F.col("_busy_key"), "left")
    width = F.when(F.col("_n") > task_rows, MINUTE).otherwise(DAY)
    return joined.withColumn(WIDTH, width).withColumn(WHOLE, F.col("_n").isNull()).drop("_busy_key", "_n")


def trailing_stats(
    points: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    windows: dict[str, int],
    probes: DataFrame | None = None,
    bucket_seconds: int = 3_600,
) -> DataFrame:
    """Trailing counts and sums per probe.

    ``points`` holds ``key``, ``time_col`` (timestamp) and ``value_col``
    (decimal). ``probes`` holds ``key`` and ``time_col`` plus any payload
    columns; when omitted every point is its own probe and the output keeps
    all columns of ``points``. For each window name ``n`` the output has
    ``{n}_count`` (bigint) and ``{n}_sum`` (decimal, 0 when empty).

    Buckets are ``bucket_seconds`` wide unless the rows carry the width of
    their key (``with_bucket_width``).
    """
    names = list(windows)
    own_width = WIDTH in points.columns
    may_be_whole = WHOLE in points.columns
    bucket_micros = (F.col(WIDTH) if own_width else F.lit(int(bucket_seconds))).cast("long") * 1_000_000
    kinds = list(range(len(names) + 1))
    # Sums of decimals have ten more digits than the values, so no account's
    # total overflows.
    scale = points.schema[value_col].dataType.scale
    points = points.withColumn("_v", F.col(value_col))

    probe_kind = 0 if probes is None else PROBE_KIND
    shift = F.lit(0).cast("bigint")
    for i, n in enumerate(names, start=1):
        shift = F.when(F.col(KIND) == F.lit(i), F.lit(int(windows[n]) * 1_000_000)).otherwise(shift)
    keep = {key, time_col, "_v", WIDTH, WHOLE}

    def with_copies(rows: DataFrame, chosen: Column) -> DataFrame:
        """Adds to each ``chosen`` point (kind 0) one copy per window, shifted
        forward by its length. Payload columns ride only on the probes."""
        own = F.array(F.col(KIND))
        kind = F.when(chosen & (F.col(KIND) == 0), F.array(*[F.lit(k) for k in kinds])).otherwise(own)
        columns = [c for c in rows.columns if c not in (KIND, TSHIFT)]
        return rows.select(*columns, F.explode(kind).alias(KIND)).select(
            *[F.col(c) if c in keep or c == BUCKET else F.when(F.col(KIND) == probe_kind, F.col(c)).alias(c) for c in columns],
            F.col(KIND),
            (F.unix_micros(F.col(time_col)) + shift).alias(TSHIFT),
        )

    if probes is None:
        rows = points.withColumn(KIND, F.lit(0))
    else:
        rows = points.select(key, time_col, "_v", *[c for c in (WIDTH, WHOLE) if c in points.columns], F.lit(0).alias(KIND))
        rows = rows.unionByName(probes.withColumn(KIND, F.lit(PROBE_KIND)), allowMissingColumns=True)
    bucketed = ~F.col(WHOLE) if may_be_whole else F.lit(True)
    rows = with_copies(rows, bucketed)
    rows = rows.withColumn(BUCKET, F.when(bucketed, F.floor(F.col(TSHIFT) / bucket_micros)).otherwise(0))
    rows = rows.repartition(key, BUCKET)
    # Keys without buckets have no earlier ones to add.
    in_buckets = rows.where(bucketed)
    if may_be_whole:
        rows = with_copies(rows, ~bucketed)

    value = F.col("_v")

    def cnt(k: int) -> F.Column:
        return F.count_if(F.col(KIND) == F.lit(k))

    def tot(k: int) -> F.Column:
        return F.sum(F.when(F.col(KIND) == F.lit(k), value))

    # Totals per (key, bucket) and the prefix over all earlier buckets of the key.
    bucket_totals = in_buckets.groupBy(key, BUCKET).agg(
        *[cnt(k).alias(f"_bc{k}") for k in kinds], *[tot(k).alias(f"_bs{k}") for k in kinds]
    )
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = bucket_totals.select(
        key,
        BUCKET,
        *[F.sum(f"_bc{k}").over(earlier).alias(f"_pc{k}") for k in kinds],
        *[F.sum(f"_bs{k}").over(earlier).alias(f"_ps{k}") for k in kinds],
    )

    # Running totals of strictly earlier rows within each (key, bucket).
    before = (
        Window.partitionBy(key, BUCKET).orderBy(TSHIFT).rangeBetween(Window.unboundedPreceding, -1)
    )
    running = rows.join(prefix, [key, BUCKET], "left").select(
        "*",
        *[cnt(k).over(before).alias(f"_rc{k}") for k in kinds],
        *[tot(k).over(before).alias(f"_rs{k}") for k in kinds],
    )
    running = running.where(F.col(KIND) == F.lit(probe_kind))

    zero = F.lit(0).cast(points.schema["_v"].dataType)

    def total_count(k: int) -> F.Column:
        return F.coalesce(F.col(f"_pc{k}"), F.lit(0)) + F.col(f"_rc{k}")

    def total_sum(k: int) -> F.Column:
        return F.coalesce(F.col(f"_ps{k}"), zero) + F.coalesce(F.col(f"_rs{k}"), zero)

    out = running
    for i, n in enumerate(names, start=1):
        out = out.withColumn(f"{n}_count", (total_count(0) - total_count(i)).cast("bigint")).withColumn(
            f"{n}_sum", (total_sum(0) - total_sum(i)).cast(f"decimal(38,{scale})")
        )
    helper = [KIND, TSHIFT, BUCKET, WIDTH, WHOLE, "_v"] + [f"_{p}{k}" for p in ("pc", "ps", "rc", "rs") for k in kinds]
    return out.drop(*helper)
