"""Accounts as they were when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import running_max_before


def at_event_time(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """``rows`` whose ``home_country``, ``home_region`` and ``account_known`` come from the
    account's latest update up to ``event_time``; rows without one keep their own.

    An as-of join without a range condition: updates and rows line up per account
    and day, and each row takes the greatest update before it. Earlier days add one
    value each, so a busy account is spread over as many tasks as it has days.
    """
    state = F.struct(F.col("changed_at"), F.col("home_country").alias("country"), F.col("home_region").alias("region"))
    versions = updates.select(F.col("id").alias("account_id"), F.col("changed_at").alias("event_time"), state.alias("_update"))
    both = rows.unionByName(versions, allowMissingColumns=True).withColumn("_day", F.to_date("event_time"))
    # An update counts for rows of its own instant, so it comes first there.
    order = [F.col("event_time"), F.col("_update").isNull()]
    told = running_max_before(both, ["account_id"], "_day", order, {"_state": F.col("_update")})
    own = F.col("_state").isNull()
    changed = {
        "home_country": F.when(own, F.col("home_country")).otherwise(F.col("_state.country")),
        "home_region": F.when(own, F.col("home_region")).otherwise(F.col("_state.region")),
        "account_known": F.col("account_known") | ~own,
    }
    return told.where(F.col("_update").isNull()).withColumns(changed).select(*rows.columns)
