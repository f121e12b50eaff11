"""Small hand-made cases with known answers, including odd rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import evaluation as ev
from riskloom.operators import features as feat
from riskloom.operators import quality, review, scores, windows
from riskloom.sources.tables import SCHEMAS

ACC = "11111111-1111-1111-1111-111111111111"
MER = "22222222-2222-2222-2222-222222222222"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transactions"])


def row(i, t, amount, account=ACC, merchant=MER, currency="USD", country="US"):
    return (f"t{i:03d}", account, merchant, t, Decimal(amount), currency, "ecommerce", country, "NY", "d", "h" * 64, False, "normal")


def dims(spark):
    accounts = spark.createDataFrame([(ACC, "ACC-1", "US", "NY", T0, "consumer")], SCHEMAS["accounts"])
    merchants = spark.createDataFrame([(MER, "MER-1", "5411", "US", "NY", "high")], SCHEMAS["merchants"])
    return accounts, merchants


def test_prior_only_windows(spark):
    rows = [row(1, T0, "10.00"), row(2, T0 + dt.timedelta(minutes=30), "30.00"), row(3, T0 + dt.timedelta(hours=2), "90.00")]
    accounts, merchants = dims(spark)
    f = feat.build_features(quality.valid_enriched(tx(spark, rows), accounts, merchants)).orderBy("event_time").collect()
    assert [r.account_tx_count_1h for r in f] == [0, 1, 0]
    assert [r.account_avg_amount_30d for r in f] == [0.0, 10.0, 20.0]
    assert f[-1].amount_to_avg_ratio == pytest.approx(4.5)
    assert [r.merchant_risk_score for r in f] == [0.9, 0.9, 0.9]


def test_window_edges_and_equal_instants(spark):
    rows = [
        row(1, T0, "5.00"),
        row(2, T0, "7.00"),  # same microsecond: never sees row 1
        row(3, T0 + dt.timedelta(hours=1), "1.00"),  # exactly one hour later: row 1 and 2 count
        row(4, T0 + dt.timedelta(days=30), "3.00"),  # lower 30-day bound is inclusive
        row(5, T0 + dt.timedelta(days=30, microseconds=1), "4.00"),  # rows at T0 just left the frame
    ]
    accounts, merchants = dims(spark)
    f = {r.id: r for r in feat.build_features(quality.valid_enriched(tx(spark, rows), accounts, merchants)).collect()}
    assert f["t001"].account_tx_count_1h == 0 and f["t002"].account_tx_count_1h == 0
    assert f["t003"].account_tx_count_1h == 2
    assert f["t004"].account_avg_amount_30d == pytest.approx((5 + 7 + 1) / 3)
    assert f["t005"].account_avg_amount_30d == pytest.approx((1 + 3) / 2)


def test_small_buckets_give_the_same_features(spark):
    rows = [row(i, T0 + dt.timedelta(minutes=7 * i), f"{i + 1}.00") for i in range(40)]
    accounts, merchants = dims(spark)
    valid = quality.valid_enriched(tx(spark, rows), accounts, merchants)
    a = sorted(tuple(r) for r in feat.build_features(valid, bucket_seconds=3_600).collect())
    b = sorted(tuple(r) for r in feat.build_features(valid, bucket_seconds=60).collect())
    assert a == b


def test_cyclical_hour_with_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 14, 30),), (dt.datetime(2025, 1, 1, 3, 0),)], "t timestamp")
    got = df.select(C.hour_sin(F.col("t")).alias("s"), C.hour_cos(F.col("t")).alias("c")).collect()
    assert got[0].s == pytest.approx(-0.608761, abs=1e-6) and got[0].c == pytest.approx(-0.793353, abs=1e-6)
    assert got[1].s == pytest.approx(0.707107, abs=1e-6) and got[1].c == pytest.approx(0.707107, abs=1e-6)


def test_quarantine_reasons_and_precedence(spark):
    accounts, merchants = dims(spark)
    rows = [
        row(1, T0, "10.00"),
        row(1, T0, "10.00"),  # exact repeat
        row(2, T0, "10.00", account="unknown"),
        row(3, None, "10.00"),  # missing event time
        row(4, T0, "0.00"),
        row(5, T0, "1.00", currency=" USD"),
        row(6, T0, "1.00", merchant="nope"),
        row(7, T0, "-1.00"),  # invalid first copy ...
        row(7, T0 + dt.timedelta(seconds=1), "2.00"),  # ... still makes the later copy a duplicate
    ]
    got = sorted(
        ((r.id, r.quarantine_reason, r.copy_number) for r in quality.classify_transactions(tx(spark, rows), accounts, merchants).collect()),
        key=lambda x: (x[0], x[2]),
    )
    assert got == [
        ("t001", None, 1),
        ("t001", "duplicate_transaction", 2),
        ("t002", "unknown_account", 1),
        ("t003", "missing_required_field", 1),
        ("t004", "invalid_amount", 1),
        ("t005", "unsupported_currency", 1),
        ("t006", "unknown_merchant", 1),
        ("t007", "invalid_amount", 1),
        ("t007", "duplicate_transaction", 2),
    ]


def test_reference_checks_never_multiply_rows(spark):
    accounts, merchants = dims(spark)
    twice = accounts.unionByName(accounts)
    rows = tx(spark, [row(1, T0, "1.00"), row(2, T0, "1.00", account=None)])
    got = sorted((r.id, r.account_known) for r in quality.check_references(rows, twice, merchants).collect())
    assert got == [("t001", True), ("t002", False)]


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(Decimal("0.2999999"),), (Decimal("0.3"),), (Decimal("0.7"),), (Decimal("0.9"),)], "p decimal(8,7)")
    assert [r.b for r in df.select(C.risk_band(F.col("p")).alias("b")).collect()] == ["low", "medium", "high", "critical"]


def test_top_factors_order_and_direction(spark):
    df = spark.createDataFrame([("s1", [0.1, -0.9, 0.3, 0.2, -0.4, 0.8, 0.5, 0.6])], "id string, contributions array<float>")
    got = scores.top_factors(df, 3).orderBy("position").collect()
    assert [(r.feature, r.direction) for r in got] == [
        ("hour_sin", "lower"),
        ("amount_to_avg_ratio", "higher"),
        ("merchant_risk_score", "higher"),
    ]


def test_status_transitions_from_open(spark):
    score = spark.createDataFrame(
        [("a1", "t1", "m", "1.0.0", Decimal("0.95"), Decimal("0.8"), [0.0] * 8, T0)], SCHEMAS["risk_scores"]
    )
    cmds = [
        ("c1", "a1", "status", "closed", None, None, "u", T0 + dt.timedelta(minutes=1)),
        ("c2", "a1", "status", "in_review", None, None, "u", T0 + dt.timedelta(minutes=2)),
        ("c3", "a1", "status", "closed", None, None, "u", T0 + dt.timedelta(minutes=3)),
        ("c4", "a1", "status", "open", None, None, "u", T0 + dt.timedelta(minutes=4)),
        ("c4", "a1", "status", "open", None, None, "u", T0 + dt.timedelta(minutes=4)),  # repeated command
        ("c5", "zz", "status", "closed", None, None, "u", T0),  # no such alert
    ]
    actions = spark.createDataFrame(cmds, SCHEMAS["review_actions"])
    got = {r.action_id: (r.from_status, r.accepted, r.event_type) for r in review.status_changes(actions, score).collect()}
    assert got == {
        "c1": ("open", True, "status_changed"),
        "c2": ("closed", False, None),
        "c3": ("closed", False, None),
        "c4": ("closed", True, "reopened"),
        "c5": (None, False, None),
    }


def test_average_precision_and_threshold(spark):
    df = spark.createDataFrame(
        [(0.1, False), (0.4, False), (0.35, True), (0.8, True)], "probability double, label boolean"
    )
    ap = ev.average_precision(ev.pr_curve(df)).first()
    assert ap.average_precision == pytest.approx(0.833333, abs=1e-6)
    assert ev.select_threshold(df, 0.7).first().threshold == pytest.approx(0.8)
    assert ev.select_threshold(df, 0.5).first().threshold == pytest.approx(0.1)
    approx = ev.approx_average_precision(df).first()
    assert abs(approx.average_precision - ap.average_precision) <= 0.01


def test_one_class_labels_are_an_error(spark):
    df = spark.createDataFrame([(0.1, True), (0.4, True)], "probability double, label boolean")
    with pytest.raises(Exception):
        ev.evaluate_scores(df).collect()
    with pytest.raises(ev.OneClassError):
        ev.approx_average_precision(df)


# Made-up payloads for the test: the card number and token below are not real.
GOOD = {
    "id": "2D809489-F64F-4C27-9618-C0A5F180F8BB",
    "eventTime": "2025-07-01T01:12:35+01:00",
    "accountId": ACC,
    "merchantId": MER,
    "amount": "28.70",
    "currency": "USD",
    "channel": "wallet",
    "country": "US",
    "region": "NY",
    "deviceId": "dv-1",
    "ipHash": "a" * 64,
}


def payloads(spark, bodies):
    return spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], SCHEMAS["payloads"])


def test_json_escaping_matches_ascii_json(spark):
    text = 'Zürich "quoted" \\ tab\t 😀 \x01'
    got = spark.createDataFrame([(text,)], "s string").select(C.json_string(F.col("s")).alias("j")).first().j
    assert got == json.dumps(text)


def test_repeats_of_one_id_are_numbered_and_written_out_in_runs(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPY_RUN", 4)
    rows = [row(1, T0, "10.00")] * 11 + [row(1, None, "9.00")] * 2 + [row(1, T0 + dt.timedelta(days=1), "8.00")] * 3
    rows += [row(2, T0, "1.00")]
    got = quality.flag_duplicates(tx(spark, rows)).where("id = 't001'").orderBy("copy_number").collect()
    assert [r.copy_number for r in got] == list(range(1, 17))
    assert [str(r.amount) for r in got] == ["9.00"] * 2 + ["10.00"] * 11 + ["8.00"] * 3
    assert [r.is_duplicate for r in got] == [False] + [True] * 15


def test_a_very_often_repeated_row_is_counted_in_full(spark):
    accounts, merchants = dims(spark)
    many = tx(spark, [row(1, T0, "10.00")]).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(300_000)))).drop("n")
    classified = quality.classify_transactions(many, accounts, merchants)
    counts = {r["quarantine_reason"]: r["rows"] for r in quality.reason_counts(classified).collect()}
    assert counts["duplicate_transaction"] == 299_999 and counts["valid"] == 1


def test_only_busy_keys_get_short_buckets_and_totals_stay_the_same(spark):
    rows = spark.sql(
        "select if(id < 40, 'busy', 'quiet') k, timestamp_seconds(id * 1700) t, cast(id as decimal(18,2)) v from range(50)"
    )
    marked = windows.with_bucket_width(rows, "k", rows, task_rows=20)
    assert {(r.k, r[windows.WIDTH]) for r in marked.collect()} == {("busy", 60), ("quiet", 86_400)}
    plain = windows.trailing_stats(rows, "k", "t", "v", {"w": 7_200})
    assert sorted(map(tuple, windows.trailing_stats(marked, "k", "t", "v", {"w": 7_200}).collect())) == sorted(map(tuple, plain.collect()))
