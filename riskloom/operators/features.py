"""The eight model features and their bounds check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.functions import columns as C
from riskloom.operators.windows import trailing_stats, with_bucket_width
from riskloom.sources.tables import TRANSACTION_COLUMNS

HISTORY_WINDOWS = {"h1": contract.HOUR_SECONDS, "d30": contract.THIRTY_DAYS_SECONDS}

FEATURE_DATASET_COLUMNS = [
    "id",
    "account_id",
    "merchant_id",
    "event_time",
    "amount",
    "currency",
    "channel",
    "country",
    "region",
    "device_id",
    "ip_hash",
    "is_fraud",
    "scenario",
    "hour_sin",
    "hour_cos",
    "account_tx_count_1h",
    "account_avg_amount_30d",
    "amount_to_avg_ratio",
    "country_mismatch",
    "merchant_risk_score",
    "feature_version",
    "event_date",
]


def mean_or_zero(total: F.Column, count: F.Column) -> F.Column:
    """Exact decimal sum over count as a double; 0 for an empty window."""
    return F.when(count > 0, total.cast("double") / count.cast("double")).otherwise(F.lit(0.0))


def account_history(valid: DataFrame, bucket_seconds: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Valid rows with ``account_tx_count_1h`` and ``account_avg_amount_30d``
    over the account's strictly earlier valid rows.

    Busy accounts are told from the rows per account in ``counted`` (default:
    ``valid``; name its source where that is cheaper to count), unless
    ``bucket_seconds`` fixes the width of the time buckets."""
    if bucket_seconds is None:
        valid = with_bucket_width(valid, "account_id", valid if counted is None else counted)
    width = {"bucket_seconds": bucket_seconds} if bucket_seconds else {}
    stats = trailing_stats(valid, "account_id", "event_time", "amount", HISTORY_WINDOWS, **width)
    return (
        stats.withColumn("account_tx_count_1h", F.col("h1_count"))
        .withColumn("account_avg_amount_30d", mean_or_zero(F.col("d30_sum"), F.col("d30_count")))
        .drop("h1_count", "h1_sum", "d30_count", "d30_sum")
    )


def build_features(
    enriched_valid: DataFrame,
    bucket_seconds: int | None = None,
    counted: DataFrame | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Feature rows from valid transactions that carry ``home_country`` and
    ``risk_tier`` (see ``quality.valid_enriched``), and the columns named in ``also``; for the
    other arguments see ``account_history``."""
    hist = account_history(enriched_valid, bucket_seconds, counted)
    return hist.select(
        *[c for c in TRANSACTION_COLUMNS if c != "amount"],
        F.col("amount").cast("double").alias("amount"),
        C.hour_sin(F.col("event_time")).alias("hour_sin"),
        C.hour_cos(F.col("event_time")).alias("hour_cos"),
        F.col("account_tx_count_1h").cast("bigint").alias("account_tx_count_1h"),
        F.col("account_avg_amount_30d"),
        C.amount_ratio(F.col("amount"), F.col("account_avg_amount_30d")).alias("amount_to_avg_ratio"),
        (F.col("country") != F.col("home_country")).cast("bigint").alias("country_mismatch"),
        C.merchant_risk_score(F.col("risk_tier")).alias("merchant_risk_score"),
        F.lit(contract.FEATURE_VERSION).alias("feature_version"),
        F.to_date(F.col("event_time")).alias("event_date"),
        *also,
    ).select(*FEATURE_DATASET_COLUMNS, *also)


def feature_violations(features: DataFrame) -> DataFrame:
    """``id``, ``violations`` (features null, NaN, infinite or out of bounds,
    in contract order) and ``within_bounds``."""
    checks = []
    for f in contract.FEATURES:
        v = F.col(f.name).cast("double")
        bad = (
            v.isNull()
            | F.isnan(v)
            | (v == F.lit(float("inf")))
            | (v == F.lit(float("-inf")))
            | (v < F.lit(f.low))
            | (v > F.lit(f.high))
        )
        checks.append(F.when(bad, F.lit(f.name)))
    violations = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return features.select("id", violations.alias("violations")).withColumn(
        "within_bounds", F.size("violations") == 0
    )
