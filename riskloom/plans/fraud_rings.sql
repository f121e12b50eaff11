-- Accounts tied together by devices used in fraudulent payments, by walking every path.
WITH RECURSIVE valid AS (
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
used AS (SELECT * FROM valid WHERE is_fraud AND device_id IS NOT NULL),
links AS (
    SELECT DISTINCT x.account_id AS a, y.account_id AS b
    FROM used x JOIN used y ON x.device_id = y.device_id AND x.account_id <> y.account_id
),
reach AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
)
SELECT r.a AS account_id, min(r.b) AS ring_id, count(DISTINCT r.b) AS ring_accounts,
       (SELECT count(*) FROM used u WHERE u.account_id = r.a) AS fraud_transactions,
       (SELECT sum(u.amount) FROM used u WHERE u.account_id = r.a) AS fraud_amount
FROM reach r GROUP BY r.a
