"""Streams over several landed files, restarts, and equality with replays."""

import os
import time

import pyarrow.parquet as pq
import pytest

from riskloom.plans import reference_sql
from riskloom.streaming import alerts, responses

from .oracle import assert_same, duck, normalise


def land_in_parts(
    source: str, folder: str, table: str, parts: int, first: int = 0, last: int | None = None, order_by: str | None = None
) -> None:
    """Writes ``table`` as ``parts`` consecutive files, oldest first
    (optionally in ``order_by`` order, the arrival order a stream assumes)."""
    data = pq.read_table(source)
    if order_by:
        data = data.sort_by(order_by)
    n = data.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    last = parts if last is None else last
    for i in range(first, last):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def arrival_sql(table_path: str) -> str:
    return f"SELECT *, file_row_number AS arrival FROM read_parquet('{table_path}', file_row_number = true)"


def expected_stream_validation(tables: str):
    path = os.path.join(tables, "transactions.parquet")
    sql = f"""
        WITH t AS ({arrival_sql(path)}),
        r AS (SELECT t.*, row_number() OVER (PARTITION BY id ORDER BY arrival) AS k FROM t)
        SELECT id, account_id, merchant_id, event_time, amount, currency, channel, country, region, device_id,
               ip_hash, is_fraud, scenario,
               CASE WHEN id IS NULL OR account_id IS NULL OR merchant_id IS NULL OR event_time IS NULL
                         OR amount IS NULL OR currency IS NULL THEN 'missing_required_field'
                    WHEN k > 1 THEN 'duplicate_transaction'
                    WHEN amount <= 0 THEN 'invalid_amount'
                    WHEN currency NOT IN ('USD', 'GBP', 'CAD', 'EUR') THEN 'unsupported_currency'
                    WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id) THEN 'unknown_account'
                    WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = r.merchant_id) THEN 'unknown_merchant'
               END AS quarantine_reason
        FROM r
    """
    return normalise(duck(tables).execute(sql).fetchall())


def replay_reviews(tables: str):
    """Arrival-order replay of analyst commands, one command at a time."""
    con = duck(tables)
    alerts_rows = con.execute(
        "SELECT id, scored_at FROM risk_scores WHERE probability >= threshold"
    ).fetchall()
    state = {sid: ["open", at, 0, None, 1] for sid, at in alerts_rows}
    path = os.path.join(tables, "review_actions.parquet")
    cmds = con.execute(f"SELECT * FROM ({arrival_sql(path)}) ORDER BY arrival").fetchall()
    cols = [d[0] for d in con.description]
    allowed = {("open", "in_review"), ("open", "closed"), ("in_review", "open"), ("in_review", "closed"), ("closed", "open")}
    seen = set()
    for raw in cmds:
        c = dict(zip(cols, raw))
        if c["action_id"] in seen:
            continue
        seen.add(c["action_id"])
        s = state.get(c["score_id"])
        if s is None:
            continue
        if c["kind"] == "status":
            if (s[0], c["target_status"]) in allowed:
                s[0], s[1], s[4] = c["target_status"], c["requested_at"], s[4] + 1
        elif c["kind"] == "decision":
            note = c["note"]
            if c["outcome"] in ("confirmed_fraud", "legitimate", "needs_review") and (note is None or len(note) <= 2000):
                s[2], s[3], s[4] = s[2] + 1, c["outcome"], s[4] + 1
    return normalise([(sid, *v) for sid, v in state.items()])


def expected_arrival_features(tables: str):
    """A plain replay: each valid row sees the valid rows of its account stored before it."""
    path = os.path.join(tables, "transactions.parquet")
    con = duck(tables)
    con.execute(f"CREATE TABLE t AS SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival) AS k FROM ({arrival_sql(path)})")
    con.execute("""CREATE TABLE v AS SELECT t.*, a.home_country FROM t JOIN accounts a ON a.id = t.account_id JOIN merchants m ON m.id = t.merchant_id
        WHERE k = 1 AND t.id IS NOT NULL AND event_time IS NOT NULL AND amount > 0 AND currency IN ('USD', 'GBP', 'CAD', 'EUR')""")
    rows = con.execute("""
        SELECT v.id, count(p.id) FILTER (p.event_time >= v.event_time - INTERVAL 3600 SECOND) AS n1,
               coalesce(CAST(sum(p.amount) AS DOUBLE) / nullif(count(p.id), 0), 0.0) AS mean, CAST(v.country <> v.home_country AS BIGINT)
        FROM v LEFT JOIN v p ON p.account_id = v.account_id AND p.arrival < v.arrival AND p.event_time < v.event_time
             AND p.event_time >= v.event_time - INTERVAL 2592000 SECOND
        GROUP BY ALL""").fetchall()
    return normalise(rows, 4)


@pytest.mark.parametrize("late", [None, "400 days"])
def test_response_stream_takes_either_side_first(spark, tmp_dir, odd, late):
    scores, actions = os.path.join(tmp_dir, "scores"), os.path.join(tmp_dir, "actions")
    os.makedirs(scores), os.makedirs(actions)
    pairs = ((scores, "risk_scores", "id"), (actions, "review_actions", "action_id"))
    for first, last in ((0, 2), (2, 4)):
        for folder, table, order in pairs:
            land_in_parts(os.path.join(odd, f"{table}.parquet"), folder, table, 4, first, last, order_by=order)
        paths = responses.run_response_stream(spark, scores, actions, os.path.join(tmp_dir, "out"), late=late, max_files_per_trigger=1)
    assert_same(responses.read_response_times(spark, paths), odd, reference_sql("alert_response_times"))
