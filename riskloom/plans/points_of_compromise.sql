-- Per merchant, customers and those who paid there within 30 days before their first fraud.
WITH valid AS (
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
)
SELECT merchant_id, count(DISTINCT account_id) AS customers,
       count(DISTINCT account_id) FILTER (WHERE victim) AS victims,
       count(DISTINCT account_id) FILTER (WHERE victim) / count(DISTINCT account_id) AS victim_share
FROM (
    SELECT p.merchant_id, p.account_id,
           EXISTS (SELECT 1 FROM (SELECT min(event_time) AS f FROM valid v WHERE v.is_fraud AND v.account_id = p.account_id)
                    WHERE p.event_time < f AND p.event_time >= f - INTERVAL 2592000 SECOND) AS victim
    FROM valid p WHERE NOT p.is_fraud
) GROUP BY merchant_id
