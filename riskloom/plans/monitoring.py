"""Queries for those who watch the service: feature drift, parity and fraud rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import features as feat
from riskloom.operators import compromise, ingest, monitoring, quality, rings, splits
from riskloom.plans import batch, feature_job
from riskloom.session import stored
from riskloom.sources.tables import TRANSACTION_COLUMNS, Tables


def find_fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts tied together by devices used in fraudulent payments."""
    t = Tables(spark, tables_dir)
    valid, _ = quality.validate_transactions(t.transactions, t.accounts, t.merchants)
    return rings.fraud_rings(valid)


def find_points_of_compromise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants by how many customers paid there shortly before their first fraud."""
    t = Tables(spark, tables_dir)
    valid, _ = quality.validate_transactions(t.transactions, t.accounts, t.merchants)
    return compromise.points_of_compromise(valid)


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the features and sums them up per day beside the training rows."""
    features = feature_job.read_features(spark, batch.run_features(spark, tables_dir).features_path)
    first_validation, first_test, _ = splits.split_bounds(features, may_be_empty=True)
    training = splits.assign_split(features, first_validation, first_test).where("split = 'train'")
    return monitoring.feature_drift(features, training)


def audit_feature_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features each new transaction was scored on beside those that the
    batch rules give once the whole ledger is known."""
    t = Tables(spark, tables_dir)
    valid, _ = quality.validate_transactions(t.transactions, t.accounts, t.merchants)
    ledger = stored(valid, "ledger")
    classified = stored(ingest.classify(t.payloads, ledger, t.accounts, t.merchants), "classified-payloads")
    online = ingest.feature_snapshots(ingest.history_context(classified, ledger))
    # An account's features depend on its own rows only.
    touched = classified.where("disposition = 'created'").select("account_id").distinct()
    after = ingest.merged_ledger(ledger, classified).join(touched, "account_id", "left_semi")
    after = after.select(
        *[F.col(c) if c in after.columns else F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in TRANSACTION_COLUMNS]
    )
    after = quality.with_references(after, t.accounts, t.merchants)
    return monitoring.feature_parity(online, feat.build_features(after))
