"""Batch queries over a folder of raw tables.

Every function here takes ``(spark, tables_dir)``, reads the raw tables it
needs from ``tables_dir`` with their fixed schemas and returns a DataFrame.
Jobs that publish data write below the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import dimensions, lineage, quality
from riskloom.plans import feature_job
from riskloom.session import prepare, scratch_path, stored
from riskloom.sources import published
from riskloom.sources.tables import TRANSACTION_COLUMNS, Tables


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.transactions, t.accounts, t.merchants


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and quarantined rows, written as two datasets (the folders
    ``valid=true`` and ``valid=false``) in one pass and returned together,
    ``quarantine_reason`` null for valid rows."""
    rows = quality.classify_transactions(*_inputs(spark, tables_dir)).select(*TRANSACTION_COLUMNS, "quarantine_reason")
    root = scratch_path(spark, "validation")
    written = rows.withColumn("valid", F.col("quarantine_reason").isNull())
    written.write.option("compression", "zstd").partitionBy("valid").parquet(root)
    return spark.read.schema(written.schema).parquet(root).select(*rows.columns)


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows per quarantine reason, plus ``valid``; all seven listed."""
    tx, acc, mer = _inputs(spark, tables_dir)
    return quality.reason_counts(quality.classify_transactions(tx, acc, mer))


def flag_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's position among the rows of its id and whether it repeats one."""
    tx = Tables(spark, tables_dir).transactions
    return quality.flag_duplicates(tx).select(
        "id", "account_id", "event_time", "amount", "copy_number", "is_duplicate"
    )


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, acc, mer = _inputs(spark, tables_dir)
    return quality.check_references(tx, acc, mer)


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, acc, mer = _inputs(spark, tables_dir)
    return quality.enrich_transactions(tx, acc, mer)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, acc, mer = _inputs(spark, tables_dir)
    return feat.build_features(quality.valid_enriched(tx, acc, mer), counted=tx)


def account_tx_count_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid row, the account's valid rows in the hour before it."""
    tx, acc, mer = _inputs(spark, tables_dir)
    hist = feat.account_history(quality.valid_enriched(tx, acc, mer), counted=tx)
    return hist.select("id", "account_id", "event_time", F.col("account_tx_count_1h").cast("bigint"))


def account_amount_baseline_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid row, the account's 30-day prior mean and this amount's ratio to it."""
    tx, acc, mer = _inputs(spark, tables_dir)
    hist = feat.account_history(quality.valid_enriched(tx, acc, mer), counted=tx)
    from riskloom.functions.columns import amount_ratio

    return hist.select(
        "id",
        "account_id",
        "event_time",
        "amount",
        "account_avg_amount_30d",
        amount_ratio(F.col("amount"), F.col("account_avg_amount_30d")).alias("amount_to_avg_ratio"),
    )


def run_features(spark: SparkSession, tables_dir: str) -> feature_job.FeatureRun:
    tx, acc, mer = _inputs(spark, tables_dir)
    return feature_job.run_feature_job(spark, tx, acc, mer, scratch_path(spark, "features"))


def build_feature_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole feature job and returns the published feature rows."""
    run = run_features(spark, tables_dir)
    return feature_job.read_features(spark, run.features_path)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest the feature job writes beside its dataset."""
    run = run_features(spark, tables_dir)
    return spark.read.parquet(run.manifest_path)


def run_quality_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run record the feature job appends to its runs table."""
    run = run_features(spark, tables_dir)
    return spark.read.parquet(run.runs_path).select(
        "job_name",
        "status",
        "error_class",
        "processed_rows",
        "rejected_rows",
        "published_rows",
        "input_fingerprints",
        "started_at",
        "finished_at",
    )


def most_unusual_transactions(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The valid transactions with the highest amount-to-30-day-mean ratio."""
    order = [F.col("amount_to_avg_ratio").desc(), F.col("id").asc()]
    top = _features(spark, tables_dir).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        "account_id",
        "event_time",
        "amount",
        "account_avg_amount_30d",
        "amount_to_avg_ratio",
    )


def check_feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_violations(_features(spark, tables_dir))


def table_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.table_fingerprint(Tables(spark, tables_dir).transactions)


def default_backfill_range(features: DataFrame) -> tuple[dt.date, dt.date]:
    """The last seven event dates of a dataset (a one-row aggregate)."""
    last = features.agg(F.max("event_date").alias("d")).first()["d"]
    return last - dt.timedelta(days=6), last


def backfill_feature_dates(
    spark: SparkSession,
    tables_dir: str,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
) -> DataFrame:
    """Publishes the dataset, then rebuilds only the dates in range (by
    default its last seven dates) in place, and returns those partitions."""
    prepare(spark)
    tx, acc, mer = _inputs(spark, tables_dir)
    run = feature_job.run_feature_job(spark, tx, acc, mer, scratch_path(spark, "features"))
    if start_date is None or end_date is None:
        start_date, end_date = default_backfill_range(feature_job.read_features(spark, run.features_path))
    rows = feature_job.backfill_feature_dates(spark, tx, acc, mer, run.features_path, start_date, end_date, manifest_path=run.manifest_path)
    return rows.select(
        "id",
        "account_id",
        "event_time",
        "amount",
        "hour_sin",
        "hour_cos",
        "account_tx_count_1h",
        "account_avg_amount_30d",
        "amount_to_avg_ratio",
        "country_mismatch",
        "merchant_risk_score",
        "feature_version",
        "event_date",
    )


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows split 70/15/15 by (event_time, id) without shuffling rows
    into one task."""
    from riskloom.operators import splits

    return splits.chronological_split(stored(_features(spark, tables_dir).select("id", "event_time"), "split-keys"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class weights from the training split of the feature rows."""
    from riskloom.operators import splits

    features = stored(_features(spark, tables_dir).select("id", "event_time", "is_fraud"), "labelled-keys")
    first_validation, first_test, _ = splits.split_bounds(features)
    train = splits.assign_split(features, first_validation, first_test).where(F.col("split") == "train")
    return splits.class_weights(train)


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies account change records by key and publishes the merged accounts
    in place of the old ones; returns what readers now see."""
    t = Tables(spark, tables_dir)
    root = scratch_path(spark, "accounts")
    published.publish(t.accounts, root)
    return published.publish(dimensions.upsert(published.read_published(spark, root), t.account_updates), root)


def refresh_features_after_account_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes accounts and features, applies the account updates to both, and
    returns the feature rows that changed. The accounts are switched last: a run
    that fails before can simply be repeated."""
    t = Tables(spark, tables_dir)
    run = run_features(spark, tables_dir)
    root = scratch_path(spark, "accounts")
    accounts = published.publish(t.accounts, root)
    changes = apply_account_updates(spark, t.transactions, accounts, t.account_updates, t.merchants, run, root)
    return changes.select("id", "account_id", "event_date", "change", "country_mismatch", "previous_country_mismatch")


def apply_account_updates(
    spark: SparkSession,
    transactions: DataFrame,
    accounts: DataFrame,
    updates: DataFrame,
    merchants: DataFrame,
    run: feature_job.FeatureRun,
    accounts_root: str,
) -> DataFrame:
    """Brings the dataset of ``run`` and the accounts published at
    ``accounts_root`` up to date; returns the changed feature rows."""
    merged = stored(dimensions.upsert(accounts, updates), "merged-accounts")
    changes = feature_job.refresh_accounts(
        spark, transactions, accounts, merged, merchants, run.features_path, run.manifest_path
    )
    published.publish(merged, accounts_root)
    return changes


def write_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes accounts, merchants and transactions as a JSON-lines snapshot
    and returns its manifest."""
    from riskloom.sources import snapshot

    t = Tables(spark, tables_dir)
    tables = {"accounts": t.accounts, "merchants": t.merchants, "transactions": t.transactions}
    return snapshot.write_snapshot(spark, tables, scratch_path(spark, "snapshot"))


def build_features_with_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature job in which each transaction meets its account as it was at
    the time of the event, so that later moves never leak into training data."""
    t = Tables(spark, tables_dir)
    out = scratch_path(spark, "account-history-features")
    run = feature_job.run_feature_job(spark, t.transactions, t.accounts, t.merchants, out, t.account_updates)
    return spark.read.parquet(run.features_path).select(
        "id", "account_id", "event_time", "home_country", "amount", "hour_sin", "hour_cos", "account_tx_count_1h",
        "account_avg_amount_30d", "amount_to_avg_ratio", "country_mismatch", "merchant_risk_score", "is_fraud",
        "feature_version", "event_date",
    )
