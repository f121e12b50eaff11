"""Online ingest queries over a folder of raw tables.

The ledger a batch of payloads is checked against is the set of valid stored
transactions (see ``quality.validate_transactions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import ingest, payloads, quality
from riskloom.session import scratch_path, stored
from riskloom.sources import published
from riskloom.sources.tables import Tables


def _ledger(t: Tables) -> DataFrame:
    valid, _ = quality.validate_transactions(t.transactions, t.accounts, t.merchants)
    return valid


def classified_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.classify(t.payloads, _ledger(t), t.accounts, t.merchants)


def _stored_ingest(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The columns of the ledger that ingest reads and the classified payloads,
    each worked out once: history takes several passes over both."""
    ledger = stored(_ledger(t).select(*ingest.LEDGER_COLUMNS), "ledger")
    return ledger, stored(ingest.classify(t.payloads, ledger, t.accounts, t.merchants), "classified-payloads")


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.validate_payloads(Tables(spark, tables_dir).payloads).select("seq", "is_valid", "error_fields")


def redact_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.redact_payloads(Tables(spark, tables_dir).payloads)


def payload_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_hashes(Tables(spark, tables_dir).payloads)


def classify_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_payloads(spark, tables_dir).select("seq", "transaction_id", "disposition")


def history_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ledger, classified = _stored_ingest(t)
    return ingest.history_context(classified, ledger).select(
        "seq",
        "transaction_id",
        "account_id",
        "event_time",
        "account_tx_count_1h",
        "account_avg_amount_30d",
        "home_country",
        "merchant_risk_score",
        "source_as_of",
    )


def feature_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ledger, classified = _stored_ingest(t)
    return ingest.feature_snapshots(ingest.history_context(classified, ledger))


def merge_ingested_into_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the merged ledger in place of the old one and returns it. Until
    the new one is complete, readers see the old ledger."""
    t = Tables(spark, tables_dir)
    root = scratch_path(spark, "ledger")
    ledger = published.publish(_ledger(t), root)
    classified = ingest.classify(t.payloads, ledger, t.accounts, t.merchants)
    return published.publish(ingest.merged_ledger(ledger, classified), root)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends refused payloads, redacted, to a quarantine table; returns it."""
    path = scratch_path(spark, "payload_quarantine")
    ingest.quarantine(classified_payloads(spark, tables_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(
        "seq", "received_at", "disposition", F.col("error_fields"), "body"
    )
