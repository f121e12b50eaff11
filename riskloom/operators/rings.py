"""Rings of accounts that fraudulent payments tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.components import connected_components
from riskloom.session import stored


def fraud_rings(valid: DataFrame) -> DataFrame:
    """Accounts whose fraudulent payments share a device with another
    account's, over any number of steps, each with its ring.

    A device links each of its accounts to the smallest of them, so a device
    shared by very many accounts gives as many links as it has accounts."""
    used = stored(
        valid.where(F.col("is_fraud") & F.col("device_id").isNotNull())
        .groupBy("account_id", "device_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount")),
        "fraud-devices",
    )
    hubs = used.groupBy("device_id").agg(F.min("account_id").alias("b"))
    links = used.join(hubs, "device_id").select(F.col("account_id").alias("a"), "b")
    found = connected_components(links)
    members = found.select(F.col("node").alias("account_id"), F.col("component").alias("ring_id")).unionByName(
        found.select(F.col("component").alias("account_id"), F.col("component").alias("ring_id")).distinct()
    )
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_accounts"))
    totals = used.groupBy("account_id").agg(
        F.sum("payments").alias("fraud_transactions"), F.sum("amount").cast("decimal(28,2)").alias("fraud_amount")
    )
    return (
        members.join(sizes, "ring_id")
        .join(totals, "account_id")
        .select("account_id", "ring_id", "ring_accounts", "fraud_transactions", "fraud_amount")
    )
