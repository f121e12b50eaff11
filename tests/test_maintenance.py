"""Jobs that change published tables, and the reports built on them."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import dimensions, monitoring, scores
from riskloom.plans import batch, feature_job, reviews, training_set
from riskloom.plans.monitoring import audit_feature_parity
from riskloom.sources import published, snapshot
from riskloom.sources.tables import Tables

from .oracle import normalise


def same(a, b, columns=None):
    columns = columns or a.columns
    return normalise(map(tuple, a.select(*columns).collect())) == normalise(map(tuple, b.select(*columns).collect()))


def test_a_failed_write_leaves_the_published_table_readable(spark, tmp_dir):
    published.publish(spark.range(3), tmp_dir)
    broken = published.read_published(spark, tmp_dir).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        published.publish(broken, tmp_dir)
    assert published.read_published(spark, tmp_dir).count() == 3
    assert published.publish(published.read_published(spark, tmp_dir).where("id > 0"), tmp_dir).count() == 2


def test_review_batches_in_time_order_equal_one_batch(spark, tmp_dir, sf001):
    t = Tables(spark, sf001)
    half = t.review_actions.agg(F.expr("percentile_approx(requested_at, 0.5)")).first()[0]
    cut = F.col("requested_at") < F.lit(half.isoformat(sep=" ")).cast("timestamp")
    once = reviews.run_review_job(spark, t.review_actions, t.risk_scores, f"{tmp_dir}/once")
    reviews.run_review_job(spark, t.review_actions.where(cut), t.risk_scores, f"{tmp_dir}/twice")
    twice = reviews.run_review_job(spark, t.review_actions.where(~cut), t.risk_scores, f"{tmp_dir}/twice")
    assert same(spark.read.parquet(once["state"]), spark.read.parquet(twice["state"]))
    for name in ("decisions", "history"):
        a, b = spark.read.parquet(once[name]).drop("batch_id"), spark.read.parquet(twice[name]).drop("batch_id")
        assert a.count() > 0 and same(a, b)


def test_account_updates_bring_the_features_up_to_date(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    # Made up for the test: one account is introduced by the updates, all others move.
    new = t.transactions.join(t.accounts.select(F.col("id").alias("account_id")), "account_id").groupBy("account_id").count().orderBy(F.desc("count")).first()[0]
    accounts = t.accounts.where(F.col("id") != new)
    updates = t.accounts.where((F.col("id") == new) | (F.col("segment") == "standard")).withColumns(
        {"home_country": F.lit("ZZ"), "changed_at": F.lit("2030-01-01").cast("timestamp")}
    )
    run = feature_job.run_feature_job(spark, t.transactions, accounts, t.merchants, f"{tmp_dir}/features")
    root = f"{tmp_dir}/accounts"
    published.publish(accounts, root)
    changes = batch.apply_account_updates(spark, t.transactions, published.read_published(spark, root), updates, t.merchants, run, root)
    assert changes.where("change = 'added'").count() == changes.where(F.col("account_id") == new).count() > 0
    after = feature_job.run_feature_job(spark, t.transactions, dimensions.upsert(accounts, updates), t.merchants, f"{tmp_dir}/after")
    assert same(feature_job.read_features(spark, run.features_path), feature_job.read_features(spark, after.features_path))
    assert spark.read.parquet(run.manifest_path).first() == spark.read.parquet(after.manifest_path).first()
    again = batch.apply_account_updates(spark, t.transactions, published.read_published(spark, root), updates, t.merchants, run, root)
    assert again.count() == 0


def test_the_feature_job_counts_every_raw_line(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    for name in feature_job.RAW_TABLES:
        snapshot.json_lines(getattr(t, name)).write.text(f"{tmp_dir}/{name}")
    # Damaged lines, made up for the test.
    bad = ['{"id":"a"', '{"id":"a"} {"id":"b"}', "", "[1]", "null", '{"id":"a"} x']
    spark.createDataFrame([(x,) for x in bad], "value string").write.mode("append").text(f"{tmp_dir}/transactions")
    run = feature_job.run_feature_job_on_files(spark, tmp_dir, f"{tmp_dir}/out")
    plain = feature_job.run_feature_job(spark, t.transactions, t.accounts, t.merchants, f"{tmp_dir}/plain")
    assert run.processed_rows == plain.processed_rows + len(bad)
    assert run.rejected_rows == plain.rejected_rows + len(bad)
    assert same(feature_job.read_features(spark, run.features_path), feature_job.read_features(spark, plain.features_path))
    assert feature_job.rows_of_run(spark, run).count() == run.processed_rows


def test_drift_quantiles_are_near_in_rank(spark, sf0001):
    features = feature_job.read_features(spark, batch.run_features(spark, sf0001).features_path)
    found = monitoring.feature_drift(features, features.where("amount < 50")).collect()
    days = features.select("event_date", "amount", "merchant_risk_score").toPandas()
    assert len(found) == 8 * days["event_date"].nunique()
    for r in found:
        if r["feature"] in ("amount", "merchant_risk_score"):
            day = days[days["event_date"] == r["event_date"]][r["feature"]]
            values = day.dropna()
            assert (r["rows"], r["nulls"]) == (len(day), len(day) - len(values))
            for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
                assert v is None if values.empty else (values < v).mean() <= q + 0.01 and (values <= v).mean() >= q - 0.01
    assert monitoring.feature_drift(features, features.where("false")).where("training_mean is not null").count() == 0


def test_verdicts_change_labels_only(spark):
    rows = [("a", False), ("b", True), ("c", True), ("d", False)]
    features = spark.createDataFrame(rows, "id string, is_fraud boolean")
    decided = spark.createDataFrame([("a", "confirmed_fraud"), ("b", "legitimate"), ("c", "needs_review")], "id string, outcome string")
    found = {r["id"]: (r["label"], r["label_source"]) for r in training_set.reviewed_labels(features, decided).collect()}
    assert found == {"a": (True, "review"), "b": (False, "review"), "c": (True, "ledger"), "d": (False, "ledger")}


def test_results_are_looked_up_for_the_ids_asked_for(spark, sf001):
    t = Tables(spark, sf001)
    best = t.risk_scores.orderBy(F.desc("probability"), "id").first()
    held = t.risk_scores.select(F.col("transaction_id").alias("id"))
    unscored = t.transactions.where("id is not null").join(held, "id", "left_anti").first()["id"]
    asked = spark.createDataFrame([(best["transaction_id"],), (unscored,), ("none",), ("none",), (None,)], "transaction_id string")
    found = {r["transaction_id"]: r for r in scores.look_up_results(asked, t.transactions, t.risk_scores, t.model_versions).collect()}
    assert {k: r["result"] for k, r in found.items()} == {best["transaction_id"]: "scored", unscored: "unscored", "none": "not_found"}
    top = found[best["transaction_id"]]
    assert top["alert_id"] == best["id"] and top["factors"] and found["none"]["factors"] is None


def test_online_features_equal_batch_features_unless_payloads_came_late(spark, sf001):
    found = audit_feature_parity(spark, sf001).collect()
    assert found and any(not r["differing"] for r in found)
    history = {"account_tx_count_1h", "account_avg_amount_30d", "amount_to_avg_ratio"}
    assert all(set(r["differing"]) <= history for r in found)
    assert all(r["batch_tx_count_1h"] >= r["online_tx_count_1h"] for r in found)
