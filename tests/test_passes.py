"""Work that grows with the ledger is done once per query, and rows that need no
shuffle are left where they are."""

import json
import uuid
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom import contract
from riskloom.operators import quality, windows
from riskloom.plans import batch, feature_job
from riskloom.plans import ingest as ingest_plans
from riskloom.session import stored
from riskloom.sources.tables import SCHEMAS


def counted(rows, column, seen):
    """``rows``, adding one to ``seen`` whenever a value of ``column`` is worked out."""

    def look(value):
        seen.add(1)
        return value

    return rows.withColumn(column, F.udf(look, rows.schema[column].dataType)(column))


@pytest.mark.parametrize("query", [batch.class_weights, batch.chronological_split])
def test_features_are_worked_out_once(spark, monkeypatch, query):
    # Made up for the test: every fifth transaction is fraud.
    names = [F.rand(i).alias(n) for i, n in enumerate(contract.FEATURE_NAMES)]
    rows = spark.range(200).select(
        F.col("id").cast("string"), F.timestamp_seconds(F.col("id") * 60).alias("event_time"), (F.col("id") % 5 == 0).alias("is_fraud"), *names
    )
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(batch, "_features", lambda *_: counted(rows, "id", seen))
    query(spark, "").collect()
    assert seen.value == 200


def transactions(spark, ids):
    """Transactions made up for the test, one per id."""
    columns = {"id": "id", "account_id": "'a'", "merchant_id": "'m'", "event_time": "timestamp '2025-07-01 10:00:00'", "amount": "10", "currency": "'USD'"}
    fields = [f.split() for f in SCHEMAS["transactions"].split(", ")]
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    return rows.selectExpr(*[f"cast({columns.get(name, 'null')} as {kind}) {name}" for name, kind in fields])


def test_ingest_history_works_out_the_ledger_once(spark, monkeypatch):
    # Made up for the test: one new payload of an account with 50 transactions.
    ids = {"id": str(uuid.UUID(int=1)), "accountId": str(uuid.UUID(int=2)), "merchantId": str(uuid.UUID(int=3))}
    more = {"eventTime": "2025-07-01T10:30:00Z", "amount": "47.60", "currency": "USD", "channel": "wallet", "country": "US"}
    body = json.dumps(ids | more | {"region": "NY", "deviceId": "dv-000-009b6bfb37a8", "ipHash": "9" * 64})
    tables = SimpleNamespace(
        payloads=spark.sql("select 1L seq, timestamp '2025-07-01 10:31:00' received_at").withColumn("body", F.lit(body)),
        accounts=spark.createDataFrame([(ids["accountId"], "US")], "id string, home_country string"),
        merchants=spark.createDataFrame([(ids["merchantId"], "low")], "id string, risk_tier string"),
    )
    ledger = transactions(spark, [str(uuid.UUID(int=i)) for i in range(100, 150)]).withColumn("account_id", F.lit(ids["accountId"]))
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(ingest_plans, "Tables", lambda *_: tables)
    monkeypatch.setattr(ingest_plans, "_ledger", lambda _: counted(ledger, "account_id", seen))
    assert [r.account_tx_count_1h for r in ingest_plans.history_context(spark, "").collect()] == [50]
    assert seen.value == 50


@pytest.mark.parametrize("held", [0, 10])
def test_only_rows_of_repeated_ids_are_compared(spark, monkeypatch, held):
    monkeypatch.setattr(quality, "HELD_HASHES", held)
    once, others = quality.by_repetition(transactions(spark, ["a", "b", "c", "b", None, "d", None, "b"]))
    assert sorted(r.id for r in once.collect()) == ["a", "c", "d"]
    assert sorted(r.id or "" for r in others.collect()) == ["", "", "b", "b", "b"]


def test_whole_keys_have_the_totals_of_bucketed_ones(spark):
    rows = spark.sql("select id % 3 k, timestamp_seconds(id * 1700) t, cast(id as decimal(18,2)) v from range(60)")
    marked = windows.with_bucket_width(rows, "k", rows)
    stats = windows.trailing_stats(marked, "k", "t", "v", {"a": 7_200, "b": 86_400})
    plain = windows.trailing_stats(rows, "k", "t", "v", {"a": 7_200, "b": 86_400})
    assert sorted(map(tuple, stats.collect())) == sorted(map(tuple, plain.collect()))


def test_validation_looks_for_repeated_ids_once(spark, monkeypatch):
    accounts = spark.createDataFrame([("a", "US", "NY")], "id string, home_country string, home_region string")
    merchants = spark.createDataFrame([("m", "low", "r")], "id string, risk_tier string, external_ref string")
    tables = (transactions(spark, ["x", "y", "x", "z"]).fillna("web").fillna(False), accounts, merchants)
    looks, look = [], quality.by_repetition
    monkeypatch.setattr(quality, "by_repetition", lambda rows: looks.append(rows) or look(rows))
    monkeypatch.setattr(batch, "_inputs", lambda *_: tables)
    parts = quality.validate_transactions(*tables)
    assert len(looks) == 1
    written = batch.validate_transactions(spark, "")
    assert len(looks) == 2
    valid, quarantined = (sorted(tuple(r) for r in part.collect()) for part in parts)
    assert (len(valid), len(quarantined)) == (3, 1)
    assert sorted(tuple(r) for r in written.where("quarantine_reason is not null").collect()) == quarantined
    assert sorted(tuple(r)[:-1] for r in written.where("quarantine_reason is null").collect()) == valid


def test_working_copies_and_features_are_packed_tightly(spark, tmp_dir):
    rows = spark.sql("select '1' id, 'a' account_id, timestamp '2025-07-01 10:00:00' event_time, date '2025-07-01' event_date")
    feature_job.write_features(rows, f"{tmp_dir}/features")
    for written in (stored(rows, "rows"), spark.read.parquet(f"{tmp_dir}/features")):
        assert all(f.endswith(".zstd.parquet") for f in written.inputFiles())
        assert written.select(*rows.columns).collect() == rows.collect()
