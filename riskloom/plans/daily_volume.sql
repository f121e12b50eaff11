-- Valid transactions and alerts per UTC day.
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
),
alerted AS (SELECT transaction_id, bool_or(probability >= threshold) AS a FROM risk_scores GROUP BY transaction_id)
SELECT CAST(timezone('UTC', v.event_time) AS DATE) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE coalesce(x.a, false)) AS alerts
FROM valid v LEFT JOIN alerted x ON x.transaction_id = v.id
GROUP BY 1
