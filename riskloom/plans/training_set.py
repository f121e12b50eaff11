"""Training sets whose labels take analysts' verdicts into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators import review, splits
from riskloom.plans import batch, feature_job
from riskloom.session import scratch_path
from riskloom.sources.tables import Tables

VERDICTS = {"confirmed_fraud": True, "legitimate": False}


def verdicts(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """``id`` of every transaction with a reviewed alert, and the ``outcome`` of
    its latest decision."""
    latest = review.latest_decisions(actions, scores).join(
        review.alerts(scores).select("score_id", F.col("transaction_id").alias("id")), "score_id"
    )
    return latest.groupBy("id").agg(F.max_by("outcome", F.struct("requested_at", "action_id")).alias("outcome"))


def reviewed_labels(features: DataFrame, decided: DataFrame) -> DataFrame:
    """``features`` with ``label`` and ``label_source``: a clear verdict counts,
    otherwise the ledger's label stays."""
    verdict = F.lit(None).cast("boolean")
    for outcome, label in VERDICTS.items():
        verdict = F.when(F.col("outcome") == outcome, F.lit(label)).otherwise(verdict)
    return (
        features.join(decided, "id", "left")
        .withColumn("label", F.coalesce(verdict, F.col("is_fraud")))
        .withColumn("label_source", F.when(verdict.isNotNull(), "review").otherwise("ledger"))
        .drop("outcome")
    )


def write_training_set(rows: DataFrame, root: str) -> tuple[str, str]:
    """Writes the set and a manifest: rows, first and last time per split, label
    and label source. Returns both paths."""
    data, manifest = f"{root}/rows", f"{root}/manifest"
    rows.write.parquet(data)
    written = rows.sparkSession.read.parquet(data)
    written.groupBy("split", "label", "label_source").agg(
        F.count("*").alias("rows"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    ).coalesce(1).write.parquet(manifest)
    return data, manifest


def publish_reviewed_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes point-in-time features with reviewed labels and their splits."""
    t = Tables(spark, tables_dir)
    features = feature_job.read_features(spark, batch.run_features(spark, tables_dir).features_path)
    first_validation, first_test, _ = splits.split_bounds(features, may_be_empty=True)
    labelled = reviewed_labels(features, verdicts(t.review_actions, t.risk_scores))
    rows = splits.assign_split(labelled, first_validation, first_test).select(
        "id", "event_time", *contract.FEATURE_NAMES, "feature_version", "label", "label_source", "split"
    )
    data, _ = write_training_set(rows, scratch_path(spark, "training-set"))
    return spark.read.parquet(data)
