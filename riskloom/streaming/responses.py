"""How soon alerts are answered, matched as scores and analysts' commands arrive.

Two streams meet in a join on the alert, within a limit after its score. Either side
may come first: the join keeps what has no partner yet, for ever or, when told how
late rows may be, until no partner can follow. The sink holds alerts and possible
answers as they were found; an alert's answer is the earliest of them, so neither
the order of arrival nor the size of a batch changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import review
from riskloom.streaming.common import read_sink, run_to_completion, table_stream, write_partition

LIMIT_HOURS = 48
#: An alert's decisions are spread over this many tasks.
SPREAD = 4
FOUND = "score_id string, scored_at timestamp, answered_at timestamp, action_id string, outcome string"


def possible_answers(scores: DataFrame, actions: DataFrame, limit_hours: int, late: str | None = None) -> DataFrame:
    """Alerts, and every accepted decision within the limit after one. ``late`` (such as
    ``"7 days"``) bounds how far behind the newest row of its stream a row may arrive;
    later ones are lost, and without it none is."""
    raised = review.alerts(scores).select("score_id", "scored_at")
    decided = (
        actions.where(F.col("kind") == "decision")
        .withColumn("_has_alert", F.lit(True))  # the join finds out
        .where(review.decision_accepted())
        .select(F.col("score_id").alias("_alert"), F.col("requested_at").alias("answered_at"), "action_id", "outcome")
    )
    if late:
        raised, decided = raised.withWatermark("scored_at", late), decided.withWatermark("answered_at", late)
    spread = raised.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("action_id"), F.lit(SPREAD)).cast("int")
    answers = spread.join(
        decided.withColumn("_to", part),
        (F.col("score_id") == F.col("_alert"))
        & (F.col("_part") == F.col("_to"))
        & (F.col("answered_at") >= F.col("scored_at"))
        & (F.col("answered_at") <= F.col("scored_at") + F.expr(f"INTERVAL {int(limit_hours)} HOURS")),
    )
    names = [field.split()[0] for field in FOUND.split(", ")]
    return answers.select(*names).unionByName(raised, allowMissingColumns=True).select(*names)


def response_times(found: DataFrame) -> DataFrame:
    """One row per alert with its first answer, or ``unanswered``."""
    answer = F.when(F.col("answered_at").isNotNull(), F.struct("answered_at", "action_id", "outcome"))
    first = found.groupBy("score_id").agg(F.max("scored_at").alias("scored_at"), F.min(answer).alias("a"))
    micros = F.unix_micros("a.answered_at") - F.unix_micros("scored_at")
    return first.select(
        "score_id",
        "scored_at",
        F.when(F.col("a").isNull(), F.lit("unanswered")).otherwise(F.lit("answered")).alias("result"),
        F.col("a.answered_at").alias("answered_at"),
        F.col("a.outcome").alias("outcome"),
        F.floor(micros / 1_000_000).cast("bigint").alias("response_seconds"),
    )


def run_response_stream(
    spark: SparkSession,
    scores_folder: str,
    actions_folder: str,
    output_dir: str,
    limit_hours: int = LIMIT_HOURS,
    late: str | None = None,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> dict[str, str]:
    root = output_dir.rstrip("/")
    paths = {"found": f"{root}/possible_answers", "checkpoint": f"{root}/_checkpoint"}

    def process(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch, paths["found"], batch_id)

    scores = table_stream(spark, scores_folder, "risk_scores", file_pattern, max_files_per_trigger)
    actions = table_stream(spark, actions_folder, "review_actions", file_pattern, max_files_per_trigger)
    run_to_completion(possible_answers(scores, actions, limit_hours, late), process, paths["checkpoint"])
    return paths


def read_response_times(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return response_times(read_sink(spark, paths["found"], FOUND))
