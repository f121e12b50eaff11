"""Watching features: drift from the training rows, and online against batch values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import contract

QUANTILES = (0.05, 0.5, 0.95)
#: Quantiles may be off by one in so many ranks.
QUANTILE_ACCURACY = 1000
#: Online and batch values further apart than this differ.
TOLERANCE = 0.000001


def _summary(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.struct(
        F.lit(name).alias("feature"),
        F.count("*").alias("rows"),
        (F.count("*") - F.count(value)).alias("nulls"),
        F.avg(value).alias("mean"),
        F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )


def _summaries() -> Column:
    return F.array(*[_summary(name) for name in contract.FEATURE_NAMES])


def feature_drift(features: DataFrame, training: DataFrame) -> DataFrame:
    """One row per event date and feature: its mean and quantiles on that day
    and over the ``training`` rows. A day's eight features are summed up in one
    partial aggregate, so rows are neither multiplied nor gathered."""
    base = {r["feature"]: r for r in training.agg(_summaries().alias("s")).first()["s"]}
    means = F.create_map(*[x for k, r in base.items() for x in (F.lit(k), F.lit(r["mean"]).cast("double"))])
    medians = F.create_map(
        *[x for k, r in base.items() for x in (F.lit(k), F.lit(r["q"][1] if r["q"] else None).cast("double"))]
    )
    days = features.groupBy("event_date").agg(_summaries().alias("s"))
    return days.select("event_date", F.explode("s").alias("s")).select(
        "event_date",
        "s.feature",
        "s.rows",
        "s.nulls",
        "s.mean",
        *[F.get("s.q", F.lit(i)).alias(name) for i, name in enumerate(("p05", "p50", "p95"))],
        F.element_at(means, F.col("s.feature")).alias("training_mean"),
        F.element_at(medians, F.col("s.feature")).alias("training_p50"),
    )


def feature_parity(online: DataFrame, batch: DataFrame) -> DataFrame:
    """Every feature snapshot of ``online`` beside the ``batch`` features of the
    same transaction, with the names of the features that differ."""
    names = contract.FEATURE_NAMES
    later = batch.select(F.col("id").alias("transaction_id"), *[F.col(n).alias(f"batch_{n}") for n in names])
    differs = []
    for name in names:
        a, b = F.col(name).cast("double"), F.col(f"batch_{name}").cast("double")
        apart = F.coalesce(F.abs(a - b) > TOLERANCE, a.isNull() != b.isNull())
        differs.append(F.when(apart, F.lit(name)))
    return online.join(later, "transaction_id", "left").select(
        "seq",
        "transaction_id",
        F.col("account_tx_count_1h").alias("online_tx_count_1h"),
        F.col("batch_account_tx_count_1h").alias("batch_tx_count_1h"),
        F.col("account_avg_amount_30d").alias("online_avg_amount_30d"),
        F.col("batch_account_avg_amount_30d").alias("batch_avg_amount_30d"),
        F.array_compact(F.array(*differs)).alias("differing"),
    )
