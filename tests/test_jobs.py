"""Publishing jobs: fingerprints, manifests, run records, snapshots, backfills."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import dimensions, lineage
from riskloom.plans import feature_job, reviews
from riskloom.sources import snapshot
from riskloom.sources.tables import Tables


def test_fingerprint_ignores_order_but_sees_every_change(spark):
    base = spark.createDataFrame(
        [("a", 1, dt.datetime(2025, 1, 1, 0, 0, 0, 1)), ("b", None, dt.datetime(2025, 1, 1)), ("", 2, None)],
        "k string, v int, t timestamp",
    )
    fp = lineage.fingerprint_value(base)
    assert lineage.fingerprint_value(base.repartition(3).orderBy(F.desc("k"))) == fp
    variants = [
        base.unionByName(base.limit(1)),  # one row repeated
        base.where("k != 'a'"),  # one row removed
        base.withColumn("t", F.when(F.col("k") == "a", F.lit("2025-01-01 00:00:00.000002").cast("timestamp")).otherwise(F.col("t"))),
        base.withColumn("k", F.when(F.col("k") == "", F.lit(None)).otherwise(F.col("k"))),  # empty text vs null
    ]
    for v in variants:
        assert lineage.fingerprint_value(v)[1] != fp[1]
    with pytest.raises(lineage.EmptyTableError):
        lineage.fingerprint_value(base.limit(0))


def test_dataset_id_ignores_output_path_and_runs_are_recorded(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    a = feature_job.run_feature_job(spark, t.transactions, t.accounts, t.merchants, os.path.join(tmp_dir, "a"))
    b = feature_job.run_feature_job(spark, t.transactions.repartition(5), t.accounts, t.merchants, os.path.join(tmp_dir, "b"))
    ma = spark.read.parquet(a.manifest_path).first()
    mb = spark.read.parquet(b.manifest_path).first()
    assert ma.dataset_id == mb.dataset_id and ma.fingerprint == mb.fingerprint
    assert ma.row_count == a.published_rows
    run = spark.read.parquet(a.runs_path).first()
    assert run.status == "succeeded" and run.processed_rows == run.rejected_rows + run.published_rows
    assert run.processed_rows == t.transactions.count()
    assert set(run.input_fingerprints) == {"accounts", "merchants", "transactions"}
    assert run.input_fingerprints["transactions"] == lineage.fingerprint_value(t.transactions)[1]


def test_failed_run_is_recorded(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    broken = t.transactions.drop("amount")
    out = os.path.join(tmp_dir, "c")
    with pytest.raises(Exception):
        feature_job.run_feature_job(spark, broken, t.accounts, t.merchants, out)
    run = spark.read.parquet(feature_job.layout(out)["runs_path"]).first()
    assert run.status == "failed" and run.error_class


def test_backfill_equals_full_build_in_range(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    run = feature_job.run_feature_job(spark, t.transactions, t.accounts, t.merchants, os.path.join(tmp_dir, "f"))
    full = feature_job.read_features(spark, run.features_path)
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    outside_before = sorted(tuple(r) for r in full.where(~F.col("event_date").between(start, end)).collect())
    expected = sorted(tuple(r) for r in full.where(F.col("event_date").between(start, end)).collect())
    got = feature_job.backfill_feature_dates(spark, t.transactions, t.accounts, t.merchants, run.features_path, start, end)
    assert sorted(tuple(r) for r in got.collect()) == expected
    after = feature_job.read_features(spark, run.features_path)
    assert sorted(tuple(r) for r in after.where(~F.col("event_date").between(start, end)).collect()) == outside_before


def test_snapshot_round_trip_and_stable_id(spark, tmp_dir, odd):
    t = Tables(spark, odd)
    tables = {"accounts": t.accounts, "merchants": t.merchants, "transactions": t.transactions}
    m1 = snapshot.write_snapshot(spark, tables, os.path.join(tmp_dir, "s1")).collect()
    m2 = snapshot.write_snapshot(spark, tables, os.path.join(tmp_dir, "s2")).collect()
    assert {r.snapshot_id for r in m1} == {r.snapshot_id for r in m2} and len({r.snapshot_id for r in m1}) == 1
    for name, df in tables.items():
        back = snapshot.read_json_lines(spark, os.path.join(tmp_dir, "s1", name), name)
        assert lineage.fingerprint_value(back) == lineage.fingerprint_value(df)
    line = spark.read.text(os.path.join(tmp_dir, "s1", "transactions")).first().value
    assert line.startswith('{"account_id":') and '"amount":"' in line


def test_upsert_is_repeatable(spark, odd):
    t = Tables(spark, odd)
    once = dimensions.upsert(t.accounts, t.account_updates)
    twice = dimensions.upsert(once, t.account_updates)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    assert once.count() == once.select("id").distinct().count()


def test_review_job_reapplied_adds_nothing(spark, tmp_dir, sf001):
    t = Tables(spark, sf001)
    paths = reviews.run_review_job(spark, t.review_actions, t.risk_scores, tmp_dir)
    counts = {k: spark.read.parquet(paths[k]).count() for k in ("decisions", "history")}
    reviews.run_review_job(spark, t.review_actions, t.risk_scores, tmp_dir)
    assert counts == {k: spark.read.parquet(paths[k]).count() for k in ("decisions", "history")}


def test_raw_jsonl_keeps_malformed_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part.jsonl"), "w") as fh:
        fh.write('{"id":"a","amount":"12.30","event_time":"2025-01-01T00:00:00.000001Z"}\n')
        fh.write('{"id":"b","amount":\n')
    rows = snapshot.read_raw_jsonl(spark, path, "transactions").orderBy("id").collect()
    assert len(rows) == 2
    good = [r for r in rows if r.id == "a"][0]
    assert str(good.amount) == "12.30" and good.event_time == dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    assert any(r._corrupt_record for r in rows if r.id is None)


def test_feature_reads_prune_dates(spark, tmp_dir, sf0001):
    t = Tables(spark, sf0001)
    run = feature_job.run_feature_job(spark, t.transactions, t.accounts, t.merchants, os.path.join(tmp_dir, "p"))
    some = feature_job.read_features(spark, run.features_path, dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert {r.event_date.month for r in some.select("event_date").distinct().collect()} == {2}
