"""Evaluation of scores against labels without a global sort.

Precision and recall at every distinct score need cumulative counts from the
highest score down. Scores are first reduced to one row per distinct value
(a partial aggregate), then cut into coarse score buckets; each bucket adds
the totals of all higher buckets (a tiny table) to a running sum computed
within the bucket. The largest window thus spans one bucket of distinct
values, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROB = "probability"
LABEL = "label"


class OneClassError(ValueError):
    """Labels are all true or all false, so the metric is undefined."""


def labels_by_transaction(transactions: DataFrame) -> DataFrame:
    """A transaction id is fraud when any of its rows says so."""
    return (
        transactions.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.bool_or(F.coalesce(F.col("is_fraud"), F.lit(False))).alias(LABEL))
        .withColumnRenamed("id", "_label_tx")
    )


def labelled_scores(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Scores with the label of their transaction; unlabelled scores drop out."""
    labels = labels_by_transaction(transactions)
    return scores.join(labels, scores["transaction_id"] == labels["_label_tx"], "inner").drop("_label_tx")


def pr_curve(labelled: DataFrame, groups: tuple[str, ...] = (), buckets: int = 1000) -> DataFrame:
    """Per group and distinct probability ``p``: ``tp``/``fp`` among scores
    with probability >= ``p``, ``positives``/``negatives`` of the group,
    ``precision``, ``recall`` and ``step_positives`` (positives exactly at p)."""
    per_p = labelled.groupBy(*groups, PROB).agg(
        F.count_if(F.col(LABEL)).alias("_pos"), F.count_if(~F.col(LABEL)).alias("_neg")
    )
    return _curve(per_p, groups, buckets)


def pr_curve_of_counts(counts: DataFrame, groups: tuple[str, ...] = (), buckets: int = 1000) -> DataFrame:
    """``pr_curve`` from partial counts: any number of rows per group and
    probability, each with its ``positives`` and ``negatives``."""
    per_p = counts.groupBy(*groups, PROB).agg(F.sum("positives").alias("_pos"), F.sum("negatives").alias("_neg"))
    return _curve(per_p, groups, buckets)


def _curve(per_p: DataFrame, groups: tuple[str, ...], buckets: int) -> DataFrame:
    g = list(groups)
    per_p = per_p.withColumn("_b", F.floor(F.col(PROB).cast("double") * F.lit(buckets)))
    btot = per_p.groupBy(*g, "_b").agg(F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg"))
    higher = (Window.partitionBy(*g) if g else Window).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*g) if g else Window.partitionBy()
    prefix = btot.select(
        *g,
        "_b",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_ppos"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_pneg"),
        F.sum("_bpos").over(whole).alias("positives"),
        F.sum("_bneg").over(whole).alias("negatives"),
    )
    within = Window.partitionBy(*g, "_b").orderBy(F.col(PROB).desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = per_p.join(prefix, g + ["_b"], "inner").select(
        *g,
        F.col(PROB),
        (F.col("_ppos") + F.sum("_pos").over(within)).cast("bigint").alias("tp"),
        (F.col("_pneg") + F.sum("_neg").over(within)).cast("bigint").alias("fp"),
        F.col("_pos").cast("bigint").alias("step_positives"),
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
    )
    return curve.withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp"))).withColumn(
        "recall", F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(F.lit(0.0))
    )


def average_precision(curve: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Step-sum average precision per group: the sum over thresholds of the
    recall rise times the precision there."""
    g = list(groups)
    return curve.groupBy(*g).agg(
        F.sum(F.col("step_positives") * F.col("precision")).alias("_num"),
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
    ).select(
        *g,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_num") / F.col("positives")
        ).alias("average_precision"),
        F.col("positives"),
        (F.col("positives") + F.col("negatives")).alias("scores"),
    )


def require_two_classes(summary: DataFrame) -> DataFrame:
    """Fails at run time when a summary row has no positive or no negative."""
    bad = (F.col("positives") == 0) | (F.col("scores") == F.col("positives"))
    return summary.withColumn(
        "positives",
        F.when(bad, F.raise_error(F.lit("labels are all true or all false"))).otherwise(F.col("positives")),
    )


def confusion(labelled: DataFrame, predicted: F.Column, groups: tuple[str, ...] = ()) -> DataFrame:
    g = list(groups)
    y = F.col(LABEL)
    agg = labelled.groupBy(*g).agg(
        F.count(F.lit(1)).alias("scores"),
        F.count_if(predicted & y).alias("tp"),
        F.count_if(predicted & ~y).alias("fp"),
        F.count_if(~predicted & ~y).alias("tn"),
        F.count_if(~predicted & y).alias("fn"),
    )
    return agg.select(
        *g,
        "scores",
        "tp",
        "fp",
        "tn",
        "fn",
        (F.col("tp") + F.col("fp")).alias("alert_volume"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def evaluate_scores(labelled: DataFrame, threshold: float | None = None) -> DataFrame:
    """Confusion counts at ``threshold``, or at each score's own threshold."""
    t = F.col("threshold") if threshold is None else F.lit(threshold)
    out = confusion(labelled, F.col(PROB) >= t)
    checked = out.withColumn(
        "tp",
        F.when(
            ((F.col("tp") + F.col("fn")) == 0) | ((F.col("fp") + F.col("tn")) == 0),
            F.raise_error(F.lit("labels are all true or all false")),
        ).otherwise(F.col("tp")),
    )
    return checked.select("tp", "fp", "tn", "fn", "alert_volume", "precision", "recall")


def select_threshold(labelled: DataFrame, minimum_precision: float = 0.7, fallback: float = 0.5) -> DataFrame:
    """Highest-recall threshold with precision >= ``minimum_precision`` (ties:
    lowest threshold), else ``fallback`` with its own precision and recall.
    One aggregate over the curve answers both."""
    curve = pr_curve(labelled)
    p = F.col(PROB).cast("double")
    qualifies = F.col("precision") >= F.lit(minimum_precision)
    chosen = curve.agg(
        F.min_by(
            F.struct(p.alias("t"), "precision", "recall"),
            F.when(qualifies, F.struct((-F.col("recall")).alias("r"), p.alias("p"))),
        ).alias("best"),
        F.min_by(F.struct("tp", "fp"), F.when(p >= F.lit(fallback), p)).alias("fb"),
        F.first("positives").alias("positives"),
    )
    found = F.col("best").isNotNull()
    fb_tp = F.coalesce(F.col("fb.tp"), F.lit(0))
    fb_fp = F.coalesce(F.col("fb.fp"), F.lit(0))
    fb_precision = F.coalesce(F.try_divide(fb_tp, fb_tp + fb_fp), F.lit(0.0))
    fb_recall = F.coalesce(F.try_divide(fb_tp, F.col("positives")), F.lit(0.0))
    return chosen.select(
        F.lit(float(minimum_precision)).alias("minimum_precision"),
        F.when(found, F.col("best.t")).otherwise(F.lit(float(fallback))).alias("threshold"),
        F.when(found, F.col("best.precision")).otherwise(fb_precision).alias("precision"),
        F.when(found, F.col("best.recall")).otherwise(fb_recall).alias("recall"),
        (~found).alias("fallback"),
    )


def approx_average_precision(labelled: DataFrame, bins: int = 10_000, max_error: float = 0.01) -> DataFrame:
    """Average precision from a fixed histogram of scores, with a guaranteed
    error bound; falls back to the exact bucketed computation only when the
    histogram's bound exceeds ``max_error``.

    Within a bin the precision at any threshold lies between the precision
    with the whole bin counted as negatives-first and positives-first, which
    bounds the bin's share of the sum.
    """
    b = F.least(F.floor(F.col(PROB).cast("double") * F.lit(bins)), F.lit(bins - 1))
    hist = labelled.groupBy(b.alias("_bin")).agg(
        F.count_if(F.col(LABEL)).alias("pos"), F.count_if(~F.col(LABEL)).alias("neg")
    )
    higher = Window.orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select(
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(higher), F.lit(0)).alias("tp0"),
        F.coalesce(F.sum("neg").over(higher), F.lit(0)).alias("fp0"),
    )
    tp1 = F.col("tp0") + F.col("pos")
    fp1 = F.col("fp0") + F.col("neg")
    est = F.col("pos") * tp1 / (tp1 + fp1)
    lo = F.col("pos") * F.coalesce(F.try_divide(F.col("tp0") + F.lit(1), F.col("tp0") + F.lit(1) + fp1), F.lit(0.0))
    hi = F.col("pos") * F.coalesce(F.try_divide(tp1, tp1 + F.col("fp0")), F.lit(0.0))
    summary = cum.agg(
        F.sum(F.when(F.col("pos") > 0, est)).alias("num"),
        F.sum(F.when(F.col("pos") > 0, hi - lo)).alias("width"),
        F.sum("pos").alias("positives"),
        F.sum(F.col("pos") + F.col("neg")).alias("scores"),
    )
    row = summary.first()
    if row is None or not row["scores"] or row["positives"] in (0, row["scores"]):
        raise OneClassError("labels are all true or all false")
    if row["width"] is not None and row["width"] / row["positives"] > max_error:
        exact = average_precision(pr_curve(labelled))
        return require_two_classes(exact).select(
            "average_precision", F.col("positives").cast("bigint"), F.col("scores").cast("bigint")
        )
    return summary.select(
        (F.col("num") / F.col("positives")).alias("average_precision"),
        F.col("positives").cast("bigint"),
        F.col("scores").cast("bigint"),
    )
