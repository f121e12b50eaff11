"""Alerts of newly ingested transactions on the analysts' desk.

Ingest leaves a score, and an alert where it is due, with each new transaction.
This job puts them beside the stored ones: analysts find both in one queue,
review both by the same commands, and the dashboard counts both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reporting
from riskloom.plans import online, reviews
from riskloom.session import prepare, stored
from riskloom.sources import published

ALERT_COLUMNS = [
    "alert_id", "source", "transaction_id", "probability", "risk_band", "amount", "currency", "merchant_ref",
    "channel", "country", "status", "latest_outcome", "created_at",
]
SCORE_COLUMNS = ["id", "transaction_id", "model_version_id", "probability", "threshold", "scored_at"]


def ingested_scores(results: DataFrame) -> DataFrame:
    """The scores that ingest gave, in the form of stored ones. Probabilities stay
    doubles, as rounding could lift one over its threshold."""
    scored = results.where("score_id is not null")
    return scored.select(F.col("score_id").alias("id"), *SCORE_COLUMNS[1:-1], F.col("ingested_at").alias("scored_at"))


def take_up_alerts(
    spark: SparkSession,
    ledger: DataFrame,
    merchants: DataFrame,
    scores: DataFrame,
    results: DataFrame,
    actions: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Applies ``actions`` to the alerts of the stored ``scores`` and of all ingest
    ``results``, and publishes the alerts and the dashboard.

    ``ledger`` holds the valid transactions stored before the ingest. Below
    ``output_dir``, ``alerts`` is the table behind the queue, ``dashboard`` the
    summary over all times, and ``reviews`` the output of the review job with
    each alert's history. Commands already applied and results already taken up
    change nothing. Returns the published alerts."""
    prepare(spark)
    root = output_dir.rstrip("/")
    numbers = {c: F.col(c).cast("double") for c in ("probability", "threshold")}
    before = scores.withColumns(numbers).select(*SCORE_COLUMNS)
    new = ingested_scores(results)
    every_score = stored(before.unionByName(new), "all-scores")
    paths = reviews.run_review_job(spark, actions, every_score, f"{root}/reviews")
    state = spark.read.parquet(paths["state"])

    arrived = results.where("status = 'accepted'").withColumn("id", F.col("transaction_id"))
    sources = {"stored": (ledger, before), "ingested": (arrived, new)}
    described = [
        reporting.described_alerts(rows, merchants, own, state).withColumn("source", F.lit(source))
        for source, (rows, own) in sources.items()
    ]
    alerts = described[0].unionByName(described[1])
    alerts = alerts.withColumn("probability", F.round("probability", 7).cast("decimal(8,7)"))
    alerts = published.publish(alerts.select(*ALERT_COLUMNS), f"{root}/alerts")

    transactions = stored(online.ledger_with(ledger, results).select("id", "event_time", "amount"), "all-transactions")
    decisions = spark.read.parquet(paths["decisions"]).withColumn("kind", F.lit("decision"))
    published.publish(reporting.dashboard_summary(transactions, every_score, decisions), f"{root}/dashboard")
    return alerts
