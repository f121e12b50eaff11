"""Reports: keyset pages tile the queue, filters are exact matches, and alerts,
their details and refused payloads hold the right values."""

import datetime as dt
import json

from riskloom.operators import reporting
from riskloom.plans import reviews, scoring

from .oracle import normalise, sql_rows


def test_pages_tile_the_whole_queue(spark, sf001):
    facts = reviews.alert_facts(spark, sf001).cache()
    whole = [r.alert_id for r in reporting.alert_queue(facts, limit=200).orderBy("rank").collect()]
    assert len(whole) == facts.count()
    seen, cursor = [], None
    while True:
        page = reporting.alert_queue_page(facts, limit=7, cursor=cursor).orderBy("rank").collect()
        seen += [r.alert_id for r in page]
        if not page or not page[-1].has_more:
            break
        last = page[-1]
        cursor = (last.probability, last.created_at, last.alert_id)
    assert seen == whole and len(set(seen)) == len(seen)
    facts.unpersist()


def test_queue_filters_are_exact(spark, sf001):
    facts = reviews.alert_facts(spark, sf001)
    some = facts.select("status", "channel").first()
    rows = reporting.alert_queue(facts, limit=200, status=some.status, channel=some.channel, min_risk=0.5).collect()
    assert rows and all(r.status == some.status and r.channel == some.channel and r.probability >= 0.5 for r in rows)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_every_score_at_its_threshold_opens_an_alert(spark, odd):
    made = scoring.create_alerts(spark, odd).collect()
    want = "SELECT *, 'open' AS status, 'created' AS event, 'system' AS actor FROM risk_scores WHERE probability >= threshold"
    want = sql_rows(odd, want, ["id", "transaction_id", "probability", "status", "scored_at", "event", "actor"])
    columns = ["score_id", "transaction_id", "probability", "status", "created_at", "created_event", "created_by"]
    assert made and normalise([[r[c] for c in columns] for r in made]) == normalise(want)
    ids = {r["score_id"]: r["alert_id"] for r in made}
    assert len(set(ids.values())) == len(made)
    assert {r["score_id"]: r["alert_id"] for r in scoring.create_alerts(spark, odd).collect()} == ids
