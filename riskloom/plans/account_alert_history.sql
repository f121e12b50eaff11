-- Alerts and latest review outcomes per account and month of the transaction.
WITH RECURSIVE alerts AS (SELECT id AS score_id, scored_at FROM risk_scores WHERE probability >= threshold),
cmds AS (
    SELECT c.*, c.score_id IN (SELECT score_id FROM alerts) AS has_alert,
           row_number() OVER (PARTITION BY c.score_id ORDER BY c.requested_at, c.action_id) AS k
    FROM (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE kind = 'status' ORDER BY action_id) c
),
walk AS (
    SELECT DISTINCT score_id, CAST(0 AS BIGINT) AS k, 'open' AS state FROM cmds
    UNION ALL
    SELECT w.score_id, w.k + 1,
           CASE WHEN (w.state, c.target_status) IN (('open', 'in_review'), ('open', 'closed'), ('in_review', 'open'),
                                                   ('in_review', 'closed'), ('closed', 'open'))
                THEN c.target_status ELSE w.state END
    FROM walk w JOIN cmds c ON c.score_id = w.score_id AND c.k = w.k + 1
),
changes AS (
    SELECT c.action_id, c.score_id, c.target_status,
           CASE WHEN c.has_alert THEN w.state END AS from_status,
           coalesce(c.has_alert AND (w.state, c.target_status) IN (('open', 'in_review'), ('open', 'closed'),
                    ('in_review', 'open'), ('in_review', 'closed'), ('closed', 'open')), false) AS accepted,
           c.actor_ref, c.requested_at
    FROM cmds c JOIN walk w ON w.score_id = c.score_id AND w.k = c.k - 1
),
decided AS (
    SELECT d.action_id, d.score_id, d.outcome, d.note, d.actor_ref, d.requested_at,
           coalesce(d.score_id IN (SELECT score_id FROM alerts)
                    AND d.outcome IN ('confirmed_fraud', 'legitimate', 'needs_review')
                    AND (d.note IS NULL OR length(d.note) <= 2000), false) AS accepted
    FROM (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE kind = 'decision' ORDER BY action_id) d
), valid AS (
    SELECT r.* FROM (
        SELECT t.*, row_number() OVER (
            PARTITION BY id
            ORDER BY event_time NULLS FIRST, id NULLS FIRST, account_id NULLS FIRST, merchant_id NULLS FIRST,
                     event_time NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, channel NULLS FIRST,
                     country NULLS FIRST, region NULLS FIRST, device_id NULLS FIRST, ip_hash NULLS FIRST,
                     is_fraud NULLS FIRST, scenario NULLS FIRST) AS copy_number
        FROM transactions t) r
    WHERE r.id IS NOT NULL AND r.account_id IS NOT NULL AND r.merchant_id IS NOT NULL
      AND r.event_time IS NOT NULL AND r.amount IS NOT NULL AND r.currency IS NOT NULL
      AND r.copy_number = 1 AND r.amount > 0 AND r.currency IN ('USD', 'GBP', 'CAD', 'EUR')
      AND EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id)
      AND EXISTS (SELECT 1 FROM merchants m WHERE m.id = r.merchant_id)
),
latest AS (
    SELECT score_id, arg_max(outcome, (requested_at, action_id)) AS outcome
    FROM decided WHERE accepted GROUP BY score_id
),
monthly AS (
    SELECT v.account_id, CAST(date_trunc('month', timezone('UTC', v.event_time)) AS DATE) AS month, count(*) AS alerts,
           count(*) FILTER (WHERE l.outcome = 'confirmed_fraud') AS confirmed_fraud,
           count(*) FILTER (WHERE l.outcome = 'legitimate') AS legitimate,
           count(*) FILTER (WHERE l.outcome = 'needs_review') AS needs_review,
           count(*) FILTER (WHERE l.outcome IS NULL) AS unlabeled
    FROM risk_scores s JOIN valid v ON v.id = s.transaction_id
    LEFT JOIN latest l ON l.score_id = s.id
    WHERE s.probability >= s.threshold
    GROUP BY 1, 2
)
SELECT m.*, (SELECT sum(e.confirmed_fraud) FROM monthly e WHERE e.account_id = m.account_id AND e.month <= m.month)
       AS confirmed_fraud_to_date
FROM monthly m
