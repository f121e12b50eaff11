"""Queries over stored scores, labels and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.operators import scores as sc
from riskloom.operators.payloads import payload_hashes
from riskloom.sources.tables import Tables


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.risk_bands(Tables(spark, tables_dir).risk_scores)


def create_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.create_alerts(Tables(spark, tables_dir).risk_scores)


def top_factors(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return sc.top_factors(Tables(spark, tables_dir).risk_scores, limit)


def transaction_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sc.transaction_results(t.transactions, t.risk_scores)


def look_up_transaction_results(spark: SparkSession, tables_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Results of the transactions with the given ids, by default those that
    clients sent as payloads."""
    t = Tables(spark, tables_dir)
    asked = payload_hashes(t.payloads) if ids is None else spark.createDataFrame([(i,) for i in ids], "transaction_id string")
    return sc.look_up_results(asked, t.transactions, t.risk_scores, t.model_versions)


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.model_summary(Tables(spark, tables_dir).model_versions)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.labelled_scores(t.risk_scores, t.transactions)


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    curve = ev.pr_curve(_labelled(spark, tables_dir))
    return curve.select(
        F.col("probability").alias("threshold"), "tp", "fp", "precision", "recall"
    )


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    ap = ev.average_precision(ev.pr_curve(_labelled(spark, tables_dir)))
    return ev.require_two_classes(ap).select(
        "average_precision", F.col("positives").cast("bigint"), F.col("scores").cast("bigint")
    )


def approx_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.approx_average_precision(_labelled(spark, tables_dir))


def select_threshold(spark: SparkSession, tables_dir: str, minimum_precision: float = 0.7) -> DataFrame:
    return ev.select_threshold(_labelled(spark, tables_dir), minimum_precision)


def evaluate_scores(spark: SparkSession, tables_dir: str, threshold: float | None = None) -> DataFrame:
    return ev.evaluate_scores(_labelled(spark, tables_dir), threshold)


def evaluate_stored_scores_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version: confusion at each score's own threshold and the
    step-sum average precision (null without both classes)."""
    labelled = _labelled(spark, tables_dir)
    groups = ("model_version_id",)
    counts = ev.confusion(labelled, F.col("probability") >= F.col("threshold"), groups)
    ap = ev.average_precision(ev.pr_curve(labelled, groups), groups).select("model_version_id", "average_precision")
    return counts.join(ap, "model_version_id", "left").select(
        "model_version_id",
        F.col("scores").cast("bigint"),
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        F.col("tn").cast("bigint"),
        F.col("fn").cast("bigint"),
        F.col("alert_volume").cast("bigint"),
        "precision",
        "recall",
        "average_precision",
    )
