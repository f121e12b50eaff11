"""Review workflow and analyst report queries, and the batch review job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators import quality, reporting, review
from riskloom.session import prepare, scratch_path, stored
from riskloom.sources.tables import Tables
from riskloom.streaming.common import ARRIVAL, earlier_batches, read_sink
from riskloom.streaming.reviews import STATE_COLUMNS, STATE_SCHEMA, apply_batch, initial_state


def _valid(t: Tables, scored: DataFrame | None = None, end=None) -> DataFrame:
    """Valid transactions. Whether a row is valid depends only on rows of the
    same id and on the reference tables, and the earliest copy of an id counts,
    so rows that a report can't show are left out before the validation: those
    whose id has no row in ``scored``, and those at or after ``end``."""
    rows = t.transactions
    if scored is not None:
        rows = rows.join(scored.select(F.col("transaction_id").alias("id")), "id", "left_semi").select(*rows.columns)
    if end is not None:
        rows = rows.where(F.col("event_time").isNull() | reporting.in_range(F.col("event_time"), None, end))
    valid, _ = quality.validate_transactions(rows, t.accounts, t.merchants)
    return valid


def apply_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.status_changes(t.review_actions, t.risk_scores).select(
        "action_id", "score_id", "target_status", "from_status", "accepted", "event_type"
    )


def record_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.decisions(t.review_actions, t.risk_scores)


def alert_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.audit_history(t.review_actions, t.risk_scores)


def latest_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review.latest_decisions(t.review_actions, t.risk_scores)


def run_review_job(spark: SparkSession, actions: DataFrame, scores: DataFrame, output_dir: str) -> dict[str, str]:
    """Applies a batch of analyst commands, by time and action id, to the state
    that earlier batches left in ``output_dir``.

    Every batch adds one partition to the command log, the decision log, the
    history table and, last, the alert state. A batch counts once its state is
    there; until then a repeated run replaces its partitions. Commands of
    earlier batches are skipped, so applying them again adds nothing. Returns
    the tables' paths, ``state`` being that of the current alert state."""
    prepare(spark)
    root = output_dir.rstrip("/")
    paths = {name: f"{root}/{name}" for name in ("commands", "decisions", "history")}
    states = read_sink(spark, f"{root}/alert_state", STATE_SCHEMA)
    last = None if states is None else states.agg(F.max("batch_id")).first()[0]
    number = 0 if last is None else last + 1

    created = initial_state(scores)
    state, seen = created, None
    if last is not None:
        committed = states.where(F.col("batch_id") == last).drop("batch_id")
        created = created.join(committed, "score_id", "left_anti")
        state = committed.unionByName(created)
        seen = earlier_batches(spark, paths["commands"], number, "action_id string")
    ordered = actions.withColumn(ARRIVAL, F.struct("requested_at", "action_id"))
    minute = F.floor(F.unix_micros("requested_at") / F.lit(60_000_000))
    commands, changed = apply_batch(ordered, seen, state, scores, minute)
    commands = stored(commands.drop(ARRIVAL), "review-commands")

    accepted = commands.where("accepted")
    decided = F.col("kind") == "decision"
    events = accepted.select(
        "score_id",
        F.when(decided, "decision_recorded").otherwise(F.col("event_type")).alias("event_type"),
        "from_status",
        F.when(~decided, F.col("target_status")).alias("to_status"),
        F.when(decided, F.col("outcome")).alias("outcome"),
        "action_id",
        "actor_ref",
        F.col("requested_at").alias("created_at"),
    )
    openings = created.select(
        "score_id",
        F.lit("created").alias("event_type"),
        F.lit("open").alias("to_status"),
        F.lit(contract.SYSTEM_ACTOR).alias("actor_ref"),
        F.col("status_changed_at").alias("created_at"),
    )
    decisions = accepted.where(decided).select("action_id", "score_id", "outcome", "note", "actor_ref", "requested_at")
    tables = {
        "commands": commands,
        "decisions": decisions,
        "history": events.unionByName(openings, allowMissingColumns=True),
        "alert_state": state.join(changed, "score_id", "left_anti").unionByName(changed).select(*STATE_COLUMNS),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={number}")
    return paths | {"state": f"{root}/alert_state/batch_id={number}"}


def apply_review_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the review job and returns the published alert state."""
    t = Tables(spark, tables_dir)
    paths = run_review_job(spark, t.review_actions, t.risk_scores, scratch_path(spark, "reviews"))
    return spark.read.parquet(paths["state"]).select(
        "score_id", "status", "status_changed_at", "decisions", "latest_outcome", "history_events"
    )


def review_outcome_counts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reporting.review_outcome_counts(_valid(t, review.alerts(t.risk_scores), end), t.risk_scores, t.review_actions, start, end)


def alert_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reporting.alert_facts(_valid(t, review.alerts(t.risk_scores)), t.merchants, t.risk_scores, t.review_actions)


def alert_queue(spark: SparkSession, tables_dir: str, limit: int = 50, **filters) -> DataFrame:
    """The queue over all alert times unless ``start``/``end`` are given."""
    return reporting.alert_queue(alert_facts(spark, tables_dir), limit, **filters)


def alert_queue_page(
    spark: SparkSession, tables_dir: str, limit: int = 50, cursor: tuple | None = None, **filters
) -> DataFrame:
    return reporting.alert_queue_page(alert_facts(spark, tables_dir), limit, cursor, **filters)


def alert_details(spark: SparkSession, tables_dir: str, alert_ids: list[str] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    facts = reporting.alert_facts(_valid(t, review.alerts(t.risk_scores)), t.merchants, t.risk_scores, t.review_actions)
    return reporting.alert_details(facts, t.model_versions, t.risk_scores, t.review_actions, alert_ids)


def dashboard_totals(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reporting.dashboard_totals(_valid(t, end=end), t.risk_scores, start, end)


def risk_band_counts(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reporting.risk_band_counts(_valid(t, t.risk_scores, end), t.risk_scores, start, end)


def daily_volume(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reporting.daily_volume(_valid(t, end=end), t.risk_scores, start, end).select(
        "day", F.col("transactions").cast("bigint"), F.col("alerts").cast("bigint")
    )


def dashboard_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Three parts of the report read the valid rows, which are worked out once.
    path = scratch_path(spark, "dashboard-transactions")
    _valid(t, end=end).select("id", "event_time", "amount").write.parquet(path)
    return reporting.dashboard_summary(spark.read.parquet(path), t.risk_scores, t.review_actions, start, end)


def merchant_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert volume, amount at risk and confirmed fraud per merchant."""
    t = Tables(spark, tables_dir)
    return reporting.merchant_alert_summary(_valid(t), t.merchants, t.risk_scores, t.review_actions)


def account_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and review outcomes per account and month."""
    t = Tables(spark, tables_dir)
    return reporting.account_alert_history(_valid(t, review.alerts(t.risk_scores)), t.risk_scores, t.review_actions)
