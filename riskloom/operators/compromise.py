"""Places where card data may have leaked.

Cards that are copied at one merchant are misused elsewhere soon after, so a
merchant where many customers paid shortly before their first fraud stands out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How long before an account's first fraud a payment counts.
LOOKBACK_SECONDS = 30 * 86_400


def points_of_compromise(valid: DataFrame) -> DataFrame:
    """Per merchant its customers, accounts with an honest payment there, and the
    victims among them, who paid there in the 30 days before their first fraud.

    Payments are reduced to one row per merchant and account before the shuffle
    that counts accounts, so a busy account or merchant is summed up in parts."""
    first = valid.where("is_fraud").groupBy("account_id").agg(F.min("event_time").alias("first_fraud"))
    paid = valid.where("not is_fraud").select("merchant_id", "account_id", "event_time").join(first, "account_id", "left")
    before = F.unix_micros("first_fraud") - F.unix_micros("event_time")
    exposed = F.coalesce((before > 0) & (before <= LOOKBACK_SECONDS * 1_000_000), F.lit(False))
    customers = paid.groupBy("merchant_id", "account_id").agg(F.bool_or(exposed).alias("victim"))
    return (
        customers.groupBy("merchant_id")
        .agg(F.count("*").alias("customers"), F.count_if("victim").alias("victims"))
        .withColumn("victim_share", F.col("victims") / F.col("customers"))
    )
