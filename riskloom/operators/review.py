"""Analyst review workflow: status transitions, decisions and audit history.

An alert is a stored score with ``probability >= threshold``, named by the
score id and open at ``scored_at``. Commands with equal ``action_id`` are
copies and count once.

Status commands fold over an alert's commands in order, and a rejected command
leaves the state alone, so the state cannot be read off the previous command.
With the allowed moves (open -> in_review | closed, in_review -> open |
closed, closed -> open) the fold has a closed form: after any command whose
target is ``open`` or ``closed`` the state *is* that target (either it moved
there or it already was there), and an ``in_review`` command only changes an
``open`` state. So the state before a command is the target of the latest
earlier open/closed command (``open`` when none), turned into ``in_review``
when that is ``open`` and an ``in_review`` command came after it. Both
"latest earlier" values are running maxima, which ``ordered`` computes per
(alert, minute) without putting a busy alert into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators.ordered import positions, running_max_before
from riskloom.operators.scores import is_alert


def alerts(scores: DataFrame) -> DataFrame:
    """One row per alert: ``score_id``, ``transaction_id``, ``scored_at``."""
    return scores.where(is_alert()).select(
        F.col("id").alias("score_id"), "transaction_id", "probability", "threshold", "model_version_id", "scored_at"
    )


def distinct_actions(actions: DataFrame) -> DataFrame:
    return actions.dropDuplicates(["action_id"])


def _minute(ts: F.Column) -> F.Column:
    """Minute bucket of an instant: orders like the instant and spreads one
    busy alert's commands over many tasks."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def _known_target() -> F.Column:
    return F.col("target_status").isin(*contract.ALERT_STATUSES)


def fold_status_commands(cmds: DataFrame, order: list[F.Column], bucket: str, initial: F.Column) -> DataFrame:
    """Applies each alert's status commands in ``order`` starting from the
    state ``initial``; ``cmds`` holds ``score_id``, ``action_id``,
    ``target_status`` and a boolean ``_has_alert``. Adds ``from_status``,
    ``accepted`` and ``event_type``. ``bucket`` must be ascending in ``order``."""
    is_reset = F.col("target_status").isin("open", "closed")
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    folded = running_max_before(
        cmds,
        ["score_id"],
        bucket,
        order,
        {
            "_last_reset": F.when(is_reset, F.struct(key.alias("k"), F.col("target_status").alias("t"))),
            "_last_review": F.when(F.col("target_status") == "in_review", key),
        },
    )
    reset_target = F.coalesce(F.col("_last_reset.t"), initial)
    review_after_reset = F.col("_last_review").isNotNull() & (
        F.col("_last_reset").isNull() | (F.col("_last_review") > F.col("_last_reset.k"))
    )
    state = F.when((reset_target == "open") & review_after_reset, F.lit("in_review")).otherwise(reset_target)
    has_alert = F.coalesce(F.col("_has_alert"), F.lit(False))
    allowed = None
    for a, b in contract.ALLOWED_TRANSITIONS:
        cond = (F.col("from_status") == a) & (F.col("target_status") == b)
        allowed = cond if allowed is None else (allowed | cond)
    out = folded.withColumn("from_status", F.when(has_alert, state))
    out = out.withColumn("accepted", has_alert & _known_target() & F.coalesce(allowed, F.lit(False)))
    event = F.when(F.col("accepted") & (F.col("target_status") == "open"), F.lit("reopened")).when(
        F.col("accepted"), F.lit("status_changed")
    )
    return out.withColumn("event_type", event).drop("_last_reset", "_last_review")


def _with_alert_flag(cmds: DataFrame, scores: DataFrame) -> DataFrame:
    alert_keys = alerts(scores).select(F.col("score_id").alias("_alert"), F.lit(True).alias("_has_alert"))
    return cmds.join(alert_keys, cmds["score_id"] == alert_keys["_alert"], "left").drop("_alert")


def status_changes(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per distinct status command with ``from_status``, ``accepted``
    and ``event_type`` (``reopened``, ``status_changed`` or null), commands
    applied per alert in (requested_at, action_id) order from ``open``."""
    cmds = _with_alert_flag(distinct_actions(actions).where(F.col("kind") == "status"), scores)
    cmds = cmds.withColumn("_minute", _minute(F.col("requested_at")))
    out = fold_status_commands(cmds, [F.col("requested_at"), F.col("action_id")], "_minute", F.lit("open"))
    return out.select(
        "action_id",
        "score_id",
        "target_status",
        "from_status",
        "accepted",
        "event_type",
        "actor_ref",
        "requested_at",
    )


def decision_accepted() -> F.Column:
    """A decision is accepted on an existing alert (any status) with a known
    outcome and a note of at most 2,000 characters."""
    return (
        F.coalesce(F.col("_has_alert"), F.lit(False))
        & F.coalesce(F.col("outcome").isin(*contract.REVIEW_OUTCOMES), F.lit(False))
        & (F.col("note").isNull() | (F.length("note") <= F.lit(contract.MAX_NOTE_CHARS)))
    )


def decisions(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per distinct decision command with ``accepted``."""
    cmds = _with_alert_flag(distinct_actions(actions).where(F.col("kind") == "decision"), scores)
    return cmds.select(
        "action_id", "score_id", "outcome", "note", "actor_ref", "requested_at", decision_accepted().alias("accepted")
    )


def audit_history(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per alert: the created event, accepted status changes and accepted
    decisions, numbered by (created_at, created first, action_id)."""
    created = alerts(scores).select(
        "score_id",
        F.lit("created").alias("event_type"),
        F.lit(None).cast("string").alias("from_status"),
        F.lit("open").alias("to_status"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("string").alias("action_id"),
        F.lit(contract.SYSTEM_ACTOR).alias("actor_ref"),
        F.col("scored_at").alias("created_at"),
        F.lit(0).alias("_rank"),
    )
    moved = status_changes(actions, scores).where("accepted").select(
        "score_id",
        "event_type",
        "from_status",
        F.col("target_status").alias("to_status"),
        F.lit(None).cast("string").alias("outcome"),
        "action_id",
        "actor_ref",
        F.col("requested_at").alias("created_at"),
        F.lit(1).alias("_rank"),
    )
    decided = decisions(actions, scores).where("accepted").select(
        "score_id",
        F.lit("decision_recorded").alias("event_type"),
        F.lit(None).cast("string").alias("from_status"),
        F.lit(None).cast("string").alias("to_status"),
        "outcome",
        "action_id",
        "actor_ref",
        F.col("requested_at").alias("created_at"),
        F.lit(1).alias("_rank"),
    )
    events = created.unionByName(moved).unionByName(decided).withColumn("_minute", _minute(F.col("created_at")))
    numbered = positions(
        events,
        ["score_id"],
        "_minute",
        [F.col("created_at"), F.col("_rank"), F.col("action_id").asc_nulls_first()],
    )
    return numbered.select(
        "score_id",
        F.col("position").cast("int"),
        "event_type",
        "from_status",
        "to_status",
        "outcome",
        "action_id",
        "actor_ref",
        "created_at",
    )


def latest_decisions(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per alert with an accepted decision, the one greatest in
    (requested_at, action_id)."""
    d = decisions(actions, scores).where("accepted")
    best = d.groupBy("score_id").agg(
        F.max_by(F.struct("action_id", "outcome", "actor_ref", "requested_at"), F.struct("requested_at", "action_id")).alias("d")
    )
    return best.select("score_id", "d.action_id", "d.outcome", "d.actor_ref", "d.requested_at")


def alert_state(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Current state of every alert after the accepted commands."""
    moves = status_changes(actions, scores).where("accepted")
    last_move = moves.groupBy("score_id").agg(
        F.max_by(F.struct("target_status", "requested_at"), F.struct("requested_at", "action_id")).alias("m"),
        F.count(F.lit(1)).alias("_moves"),
    )
    decided = decisions(actions, scores).where("accepted")
    dec = decided.groupBy("score_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.max_by(F.col("outcome"), F.struct("requested_at", "action_id")).alias("latest_outcome"),
    )
    a = alerts(scores)
    out = a.join(last_move, "score_id", "left").join(dec, "score_id", "left")
    return out.select(
        "score_id",
        F.coalesce(F.col("m.target_status"), F.lit("open")).alias("status"),
        F.coalesce(F.col("m.requested_at"), F.col("scored_at")).alias("status_changed_at"),
        F.coalesce(F.col("decisions"), F.lit(0)).cast("bigint").alias("decisions"),
        "latest_outcome",
        (F.lit(1) + F.coalesce(F.col("_moves"), F.lit(0)) + F.coalesce(F.col("decisions"), F.lit(0)))
        .cast("bigint")
        .alias("history_events"),
    )
