"""Operators over stored model scores: bands, alerts, explanations, results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.functions.columns import risk_band
from riskloom.functions.ids import name_uuid


FACTORS = "array<struct<feature:string,label:string,direction:string,contribution:double>>"


def is_alert() -> F.Column:
    """A stored score raised an alert when its probability reaches its threshold."""
    return F.col("probability") >= F.col("threshold")


def alert_id(score_id: F.Column) -> F.Column:
    return name_uuid("alert", score_id)


def risk_bands(scores: DataFrame) -> DataFrame:
    return scores.select("id", "probability", risk_band(F.col("probability")).alias("risk_band"))


def create_alerts(scores: DataFrame) -> DataFrame:
    """An open alert with a ``created`` event by the system per alerting score."""
    return scores.where(is_alert()).select(
        F.col("id").alias("score_id"),
        alert_id(F.col("id")).alias("alert_id"),
        "transaction_id",
        "probability",
        F.lit("open").alias("status"),
        F.col("scored_at").alias("created_at"),
        F.lit("created").alias("created_event"),
        F.lit(contract.SYSTEM_ACTOR).alias("created_by"),
    )


def ranked_factors(contributions: F.Column, limit: int = 10) -> F.Column:
    """Array of explanation factors: non-null contributions by absolute value
    descending, ties in contract order, at most ``limit``. Pure array work,
    so no shuffle is needed."""
    names = F.array(*[F.lit(f.name) for f in contract.FEATURES])
    labels = F.array(*[F.lit(f.label) for f in contract.FEATURES])
    indexed = F.transform(
        contributions,
        lambda v, i: F.struct(
            (-F.abs(v.cast("double"))).alias("key"),
            i.alias("idx"),
            v.cast("double").alias("contribution"),
        ),
    )
    known = F.filter(indexed, lambda s: s["contribution"].isNotNull() & (s["idx"] < F.lit(len(contract.FEATURES))))
    ordered = F.slice(F.array_sort(known), 1, limit)
    return F.transform(
        ordered,
        lambda s: F.struct(
            F.element_at(names, s["idx"] + 1).alias("feature"),
            F.element_at(labels, s["idx"] + 1).alias("label"),
            F.when(s["contribution"] >= 0, F.lit("higher")).otherwise(F.lit("lower")).alias("direction"),
            s["contribution"].alias("contribution"),
        ),
    )


def top_factors(scores: DataFrame, limit: int = 10) -> DataFrame:
    factors = scores.select(F.col("id").alias("score_id"), ranked_factors(F.col("contributions"), limit).alias("f"))
    return factors.select("score_id", F.posexplode("f").alias("pos", "x")).select(
        "score_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("x.feature").alias("feature"),
        F.col("x.label").alias("label"),
        F.col("x.direction").alias("direction"),
        F.col("x.contribution").alias("contribution"),
    )


def transaction_results(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per distinct transaction id: its score, model and alert, or unscored.

    Should a transaction carry several scores, the latest (by scored_at, id)
    is its result, so a transaction never yields two rows.
    """
    ids = transactions.select("id").where(F.col("id").isNotNull()).distinct()
    latest = scores.groupBy("transaction_id").agg(
        F.max_by(
            F.struct("id", "model_version_id", "probability", "threshold"),
            F.struct("scored_at", "id"),
        ).alias("s")
    )
    joined = ids.join(latest, ids["id"] == latest["transaction_id"], "left")
    scored = F.col("s").isNotNull()
    alert = F.col("s.probability") >= F.col("s.threshold")
    return joined.select(
        ids["id"].alias("transaction_id"),
        F.when(scored, F.lit("scored")).otherwise(F.lit("unscored")).alias("result"),
        F.col("s.id").alias("score_id"),
        F.col("s.model_version_id").alias("model_version_id"),
        F.col("s.probability").alias("probability"),
        F.when(scored, alert).alias("alert"),
        F.when(scored & alert, F.col("s.id")).alias("alert_id"),
    )


def look_up_results(asked: DataFrame, transactions: DataFrame, scores: DataFrame, models: DataFrame) -> DataFrame:
    """The outcome of every distinct, non-null ``transaction_id`` of ``asked``:
    ``not_found``, ``unscored`` or ``scored``, the last with its latest score,
    model, ranked factors and alert. The large tables are cut down to the ids
    asked for before anything else happens to them."""
    ids = asked.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    known = (
        transactions.select(F.col("id").alias("transaction_id"))
        .join(ids, "transaction_id", "left_semi")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    latest = (
        scores.join(ids, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct(*scores.columns), F.struct("scored_at", "id")).alias("s"))
    )
    versions = models.select(F.col("id").alias("_model"), F.col("version").alias("model_version")).dropDuplicates(["_model"])
    found = (
        ids.join(known, "transaction_id", "left")
        .join(latest, "transaction_id", "left")
        .withColumn("s", F.when(F.col("known"), F.col("s")))
        .join(versions, F.col("s.model_version_id") == F.col("_model"), "left")
    )
    scored = F.col("s").isNotNull()
    factors = ranked_factors(F.col("s.contributions"))
    return found.select(
        "transaction_id",
        F.when(F.col("known").isNull(), "not_found").when(scored, "scored").otherwise("unscored").alias("result"),
        F.col("s.id").alias("score_id"),
        F.col("s.probability").alias("probability"),
        F.when(scored, risk_band(F.col("s.probability"))).alias("risk_band"),
        F.col("s.threshold").alias("threshold"),
        "model_version",
        F.col("s.feature_version").alias("feature_version"),
        F.col("s.scored_at").alias("scored_at"),
        F.when(scored, F.coalesce(factors, F.array().cast(FACTORS))).alias("factors"),
        F.when(F.col("s.probability") >= F.col("s.threshold"), F.col("s.id")).alias("alert_id"),
    )


def serving_model(models: DataFrame) -> DataFrame:
    """The active model with the latest activation (ties: greatest id); none
    when no model is active."""
    active = models.where(F.col("status") == "active")
    best = active.agg(F.max_by(F.struct(*models.columns), F.struct("activated_at", "id")).alias("m"))
    return best.where(F.col("m").isNotNull()).select("m.*")


def model_summary(models: DataFrame) -> DataFrame:
    m = serving_model(models)
    present = F.lit(True)
    for key in contract.REQUIRED_MODEL_METRICS:
        present = present & F.coalesce(F.map_contains_key(F.col("metrics"), F.lit(key)), F.lit(False))

    def metric(key: str, dtype: str) -> F.Column:
        value = F.element_at(F.col("metrics"), F.lit(key))
        if dtype == "bigint":
            value = F.round(value).cast("bigint")
        return F.when(F.col("metrics_available"), value).alias(key)

    with_flag = m.withColumn("metrics_available", present)
    return with_flag.select(
        "id",
        "name",
        "version",
        "feature_version",
        "threshold",
        "activated_at",
        "metrics_available",
        metric("precision", "double"),
        metric("recall", "double"),
        metric("pr_auc", "double"),
        metric("true_positive", "bigint"),
        metric("false_positive", "bigint"),
        metric("true_negative", "bigint"),
        metric("false_negative", "bigint"),
        metric("alert_volume", "bigint"),
    )
