-- Scores of valid transactions per risk band, all four bands listed.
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
s AS (
    SELECT CASE WHEN probability < 0.3 THEN 'low' WHEN probability < 0.7 THEN 'medium'
                WHEN probability < 0.9 THEN 'high' ELSE 'critical' END AS band
    FROM risk_scores WHERE transaction_id IN (SELECT id FROM valid)
),
names(risk_band) AS (VALUES ('low'), ('medium'), ('high'), ('critical'))
SELECT n.risk_band, (SELECT count(*) FROM s WHERE s.band = n.risk_band) AS scores FROM names n
