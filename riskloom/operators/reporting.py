"""Analyst reports: alert facts, the alert queue and its pages, alert details
and the operations dashboard.

The queue is a filter plus a top-k (``orderBy().limit()`` plans as a
per-partition top-k merged once, never a global sort). Dashboard parts are
conditional aggregates grouped by day; the totals are re-aggregated from the
days, so the parts always reconcile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.functions.columns import risk_band
from riskloom.operators import review
from riskloom.operators.scores import is_alert

def queue_order() -> list[F.Column]:
    """Riskiest first: probability, then created_at, then alert_id, all descending."""
    return [F.col("probability").desc(), F.col("created_at").desc(), F.col("alert_id").desc()]


def _ts(value) -> F.Column:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.isoformat(sep=" ")).cast("timestamp")
    return F.lit(value).cast("timestamp")


def in_range(col: F.Column, start, end) -> F.Column:
    """``start <= col < end``; a missing bound is open."""
    if start is not None and end is not None and start >= end:
        raise ValueError("start must be before end")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= _ts(start))
    if end is not None:
        cond = cond & (col < _ts(end))
    return cond


def alert_facts(valid_tx: DataFrame, merchants: DataFrame, scores: DataFrame, actions: DataFrame) -> DataFrame:
    """One summary row per alert whose transaction is valid and whose
    merchant exists, with the alert's current review status."""
    return described_alerts(valid_tx, merchants, scores, review.alert_state(actions, scores)).drop("latest_outcome")


def described_alerts(valid_tx: DataFrame, merchants: DataFrame, scores: DataFrame, state: DataFrame) -> DataFrame:
    """Alert facts with ``latest_outcome``, both from review ``state``
    (``score_id``, ``status``, ``latest_outcome``)."""
    a = review.alerts(scores)
    tx = valid_tx.select(
        F.col("id").alias("_tx"), "amount", "currency", "channel", "country", F.col("merchant_id").alias("_mid")
    )
    mer = merchants.select(F.col("id").alias("_mer"), F.col("external_ref").alias("merchant_ref")).dropDuplicates(["_mer"])
    state = state.select(F.col("score_id").alias("_sid"), "status", "latest_outcome")
    joined = (
        a.join(tx, a["transaction_id"] == tx["_tx"], "inner")
        .join(mer, F.col("_mid") == F.col("_mer"), "inner")
        .join(state, a["score_id"] == state["_sid"], "left")
    )
    return joined.select(
        F.col("score_id").alias("alert_id"),
        "transaction_id",
        "probability",
        risk_band(F.col("probability")).alias("risk_band"),
        "amount",
        "currency",
        "merchant_ref",
        "channel",
        "country",
        F.coalesce(F.col("status"), F.lit("open")).alias("status"),
        F.col("scored_at").alias("created_at"),
        "latest_outcome",
    )


def queue_filter(
    facts: DataFrame,
    start=None,
    end=None,
    status: str | None = None,
    min_risk: float | None = None,
    merchant_ref: str | None = None,
    channel: str | None = None,
    country: str | None = None,
) -> DataFrame:
    cond = in_range(F.col("created_at"), start, end)
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if min_risk is not None:
        cond = cond & (F.col("probability") >= F.lit(min_risk).cast("decimal(8,7)"))
    for name, value in (("merchant_ref", merchant_ref), ("channel", channel), ("country", country)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return facts.where(cond)


def check_limit(limit: int) -> int:
    if not 1 <= int(limit) <= 200:
        raise ValueError("limit must be between 1 and 200")
    return int(limit)


def _ranked(top: DataFrame) -> DataFrame:
    """Numbers the (at most 200) rows of a top-k in queue order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*queue_order())).cast("int"))


def alert_queue(facts: DataFrame, limit: int = 50, **filters) -> DataFrame:
    top = queue_filter(facts, **filters).orderBy(*queue_order()).limit(check_limit(limit))
    return _ranked(top).select(
        "rank",
        "alert_id",
        "transaction_id",
        "probability",
        "risk_band",
        "amount",
        "currency",
        "merchant_ref",
        "channel",
        "country",
        "status",
        "created_at",
    )


def after_cursor(cursor: tuple) -> F.Column:
    """Rows strictly after ``(probability, created_at, alert_id)`` in the
    descending queue order."""
    p, created, alert = cursor
    p = F.lit(str(p)).cast("decimal(8,7)")
    c = _ts(created)
    a = F.lit(alert)
    return (
        (F.col("probability") < p)
        | ((F.col("probability") == p) & (F.col("created_at") < c))
        | ((F.col("probability") == p) & (F.col("created_at") == c) & (F.col("alert_id") < a))
    )


def alert_queue_page(facts: DataFrame, limit: int = 50, cursor: tuple | None = None, **filters) -> DataFrame:
    """The next page after ``cursor`` and whether more rows remain. Fetches
    ``limit + 1`` rows to learn that, in one top-k."""
    limit = check_limit(limit)
    rows = queue_filter(facts, **filters)
    if cursor is not None:
        rows = rows.where(after_cursor(cursor))
    top = _ranked(rows.orderBy(*queue_order()).limit(limit + 1))
    more = F.max("rank").over(Window.partitionBy()) > F.lit(limit)
    return top.withColumn("has_more", more).where(F.col("rank") <= limit).select(
        "rank", "alert_id", "probability", "created_at", "status", "has_more"
    )


def alert_details(
    facts: DataFrame, models: DataFrame, scores: DataFrame, actions: DataFrame, alert_ids: list[str] | None = None
) -> DataFrame:
    """Alert facts with model identity, ordered history and decisions."""
    f = facts if alert_ids is None else facts.where(F.col("alert_id").isin(*alert_ids))
    sc = scores.select(F.col("id").alias("_sid"), "model_version_id")
    mv = models.select(
        F.col("id").alias("_mv"), F.col("name").alias("model_name"), F.col("version").alias("model_version")
    ).dropDuplicates(["_mv"])
    hist = review.audit_history(actions, scores)
    hist_arr = hist.groupBy(F.col("score_id").alias("_h")).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("position").alias("_pos"),
                        F.struct("event_type", "from_status", "to_status", "actor_ref", "created_at").alias("e"),
                    )
                )
            ),
            lambda s: s["e"],
        ).alias("history")
    )
    dec = review.decisions(actions, scores).where("accepted")
    dec_arr = dec.groupBy(F.col("score_id").alias("_d")).agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.struct(F.col("requested_at").alias("r"), F.col("action_id").alias("a")).alias("_k"),
                        F.struct("action_id", "outcome", "note", "actor_ref", "requested_at").alias("e"),
                    )
                )
            ),
            lambda s: s["e"],
        ).alias("decisions")
    )
    hist_type = "array<struct<event_type:string,from_status:string,to_status:string,actor_ref:string,created_at:timestamp>>"
    dec_type = "array<struct<action_id:string,outcome:string,note:string,actor_ref:string,requested_at:timestamp>>"
    out = (
        f.join(sc, f["alert_id"] == sc["_sid"], "left")
        .join(mv, F.col("model_version_id") == F.col("_mv"), "left")
        .join(hist_arr, f["alert_id"] == hist_arr["_h"], "left")
        .join(dec_arr, f["alert_id"] == dec_arr["_d"], "left")
    )
    return out.select(
        "alert_id",
        "transaction_id",
        "probability",
        "risk_band",
        "amount",
        "currency",
        "status",
        "created_at",
        "model_version_id",
        "model_name",
        "model_version",
        F.coalesce(F.col("history"), F.array().cast(hist_type)).alias("history"),
        F.coalesce(F.col("decisions"), F.array().cast(dec_type)).alias("decisions"),
    )


def _alerted_transactions(scores: DataFrame) -> DataFrame:
    """Per transaction id: whether any of its scores raised an alert."""
    return scores.groupBy(F.col("transaction_id").alias("_atx")).agg(F.bool_or(is_alert()).alias("_alerted"))


def daily_volume(valid_tx: DataFrame, scores: DataFrame, start=None, end=None) -> DataFrame:
    tx = valid_tx.where(in_range(F.col("event_time"), start, end)).select("id", "event_time", "amount")
    flagged = tx.join(_alerted_transactions(scores), tx["id"] == F.col("_atx"), "left")
    alerted = F.coalesce(F.col("_alerted"), F.lit(False))
    return flagged.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(alerted).alias("alerts"),
        F.sum(F.when(alerted, F.col("amount"))).alias("_at_risk"),
    )


def dashboard_totals(valid_tx: DataFrame, scores: DataFrame, start=None, end=None) -> DataFrame:
    days = daily_volume(valid_tx, scores, start, end)
    return days.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("_at_risk"), F.lit(0)).cast("decimal(28,2)").alias("amount_at_risk"),
    )


def _scores_in_range(valid_tx: DataFrame, scores: DataFrame, start, end) -> DataFrame:
    tx = valid_tx.where(in_range(F.col("event_time"), start, end)).select(F.col("id").alias("_tx"))
    return scores.join(tx, scores["transaction_id"] == tx["_tx"], "left_semi")


def risk_band_counts(valid_tx: DataFrame, scores: DataFrame, start=None, end=None) -> DataFrame:
    s = _scores_in_range(valid_tx, scores, start, end)
    band = risk_band(F.col("probability"))
    counts = s.agg(*[F.count_if(band == F.lit(b)).alias(b) for b in contract.RISK_BAND_NAMES])
    stack = ", ".join(f"'{b}', `{b}`" for b in contract.RISK_BAND_NAMES)
    return counts.selectExpr(f"stack({len(contract.RISK_BAND_NAMES)}, {stack}) as (risk_band, scores)")


def review_outcome_counts(
    valid_tx: DataFrame, scores: DataFrame, actions: DataFrame, start=None, end=None
) -> DataFrame:
    names = list(contract.REVIEW_OUTCOMES) + [contract.UNLABELED]
    counts = _outcome_counts(valid_tx, scores, actions, start, end)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (outcome, alerts)")


def _outcome_counts(valid_tx: DataFrame, scores: DataFrame, actions: DataFrame, start, end) -> DataFrame:
    a = _scores_in_range(valid_tx, scores.where(is_alert()), start, end).select(F.col("id").alias("score_id"))
    latest = review.latest_decisions(actions, scores).select("score_id", "outcome")
    outcome = F.coalesce(F.col("outcome"), F.lit(contract.UNLABELED))
    names = list(contract.REVIEW_OUTCOMES) + [contract.UNLABELED]
    return a.join(latest, "score_id", "left").agg(
        *[F.count_if(outcome == F.lit(n)).cast("bigint").alias(n) for n in names]
    )


def dashboard_summary(
    valid_tx: DataFrame, scores: DataFrame, actions: DataFrame, start=None, end=None
) -> DataFrame:
    """Totals, risk bands, review outcomes and the daily series in one row."""
    days = daily_volume(valid_tx, scores, start, end)
    totals = days.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("_at_risk"), F.lit(0)).cast("decimal(28,2)").alias("amount_at_risk"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "day",
                    F.col("transactions").cast("bigint").alias("transactions"),
                    F.col("alerts").cast("bigint").alias("alerts"),
                )
            )
        ).alias("daily"),
    )
    s = _scores_in_range(valid_tx, scores, start, end)
    band = risk_band(F.col("probability"))
    bands = s.agg(*[F.count_if(band == F.lit(b)).cast("bigint").alias(b) for b in contract.RISK_BAND_NAMES])
    outcomes = _outcome_counts(valid_tx, scores, actions, start, end)
    # Three one-row parts with disjoint columns: stack them and take each
    # column's only value, which needs no join.
    parts = totals.unionByName(bands, allowMissingColumns=True).unionByName(outcomes, allowMissingColumns=True)
    joined = parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in parts.columns])
    return joined.select(
        "transactions",
        "alerts",
        "amount_at_risk",
        *contract.RISK_BAND_NAMES,
        *contract.REVIEW_OUTCOMES,
        contract.UNLABELED,
        "daily",
    )


def merchant_alert_summary(valid_tx: DataFrame, merchants: DataFrame, scores: DataFrame, actions: DataFrame) -> DataFrame:
    """Per merchant with valid transactions: how many there are, how many
    raised an alert, the amount at risk, the alert rate and how many alerts
    analysts confirmed as fraud (latest decision). All parts are partial
    aggregates, so a merchant holding a large share of the rows is still
    reduced per task before the shuffle."""
    tx = valid_tx.select(F.col("id").alias("_tx"), "merchant_id", "amount")
    alerted = _alerted_transactions(scores)
    latest = review.latest_decisions(actions, scores).where(F.col("outcome") == "confirmed_fraud")
    confirmed = (
        review.alerts(scores)
        .join(latest.select("score_id"), "score_id", "left_semi")
        .select(F.col("transaction_id").alias("_ctx"))
        .distinct()
        .withColumn("_confirmed", F.lit(True))
    )
    rows = tx.join(alerted, tx["_tx"] == alerted["_atx"], "left").join(
        confirmed, tx["_tx"] == confirmed["_ctx"], "left"
    )
    is_alert = F.coalesce(F.col("_alerted"), F.lit(False))
    per_merchant = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(is_alert).alias("alerts"),
        F.coalesce(F.sum(F.when(is_alert, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("amount_at_risk"),
        F.count_if(is_alert & F.coalesce(F.col("_confirmed"), F.lit(False))).alias("confirmed_fraud"),
    )
    mer = merchants.select(
        F.col("id").alias("_mer"), F.col("external_ref").alias("merchant_ref"), "risk_tier"
    ).dropDuplicates(["_mer"])
    return per_merchant.join(mer, per_merchant["merchant_id"] == mer["_mer"], "left").select(
        "merchant_id",
        "merchant_ref",
        "risk_tier",
        F.col("transactions").cast("bigint"),
        F.col("alerts").cast("bigint"),
        "amount_at_risk",
        (F.col("alerts") / F.col("transactions")).alias("alert_rate"),
        F.col("confirmed_fraud").cast("bigint"),
    )


def account_alert_history(valid_tx: DataFrame, scores: DataFrame, actions: DataFrame) -> DataFrame:
    """Per account and UTC month of the transactions: alerts, their latest
    review outcomes, and the fraud confirmed on the account up to that month.
    The running total sees one row per account and month."""
    latest = review.latest_decisions(actions, scores).select("score_id", "outcome")
    tx = valid_tx.select(F.col("id").alias("transaction_id"), "account_id", "event_time")
    outcome = F.coalesce(F.col("outcome"), F.lit(contract.UNLABELED))
    months = (
        review.alerts(scores)
        .select("score_id", "transaction_id")
        .join(tx, "transaction_id")
        .join(latest, "score_id", "left")
        .groupBy("account_id", F.to_date(F.date_trunc("month", "event_time")).alias("month"))
        .agg(
            F.count("*").alias("alerts"),
            *[F.count_if(outcome == F.lit(n)).alias(n) for n in [*contract.REVIEW_OUTCOMES, contract.UNLABELED]],
        )
    )
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "account_id",
        "month",
        "alerts",
        "confirmed_fraud",
        "legitimate",
        "needs_review",
        "unlabeled",
        F.sum("confirmed_fraud").over(so_far).alias("confirmed_fraud_to_date"),
    )
