"""Daily score and alert counts kept up to date as scores arrive.

A streaming aggregation keyed by the UTC day of ``scored_at`` with no
watermark: a late score still updates its own day. The per-day state lives in
the checkpoint (one row per day, so it stays small), and every micro-batch
rewrites the complete, small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.scores import is_alert
from riskloom.streaming.common import run_to_completion, table_stream


def daily_counts(scores: DataFrame) -> DataFrame:
    return scores.groupBy(F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("scores"),
        F.count_if(is_alert()).cast("bigint").alias("alerts"),
    )


def run_daily_alert_stream(
    spark: SparkSession,
    source_folder: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> dict[str, str]:
    root = output_dir.rstrip("/")
    paths = {"counts": f"{root}/daily_counts", "checkpoint": f"{root}/_checkpoint"}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(paths["counts"])

    stream = table_stream(spark, source_folder, "risk_scores", file_pattern, max_files_per_trigger)
    run_to_completion(daily_counts(stream), process, paths["checkpoint"], output_mode="complete")
    return paths
