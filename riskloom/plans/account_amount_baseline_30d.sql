-- Per valid transaction, the account's 30-day prior mean and the amount's ratio to it.
WITH f AS (
    WITH ranked AS (
        SELECT t.*,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY event_time NULLS FIRST, id NULLS FIRST, account_id NULLS FIRST,
                            merchant_id NULLS FIRST, event_time NULLS FIRST, amount NULLS FIRST,
                            currency NULLS FIRST, channel NULLS FIRST, country NULLS FIRST,
                            region NULLS FIRST, device_id NULLS FIRST, ip_hash NULLS FIRST,
                            is_fraud NULLS FIRST, scenario NULLS FIRST) AS copy_number
        FROM transactions t
    ),
    valid AS (
        SELECT r.*, a.home_country, m.risk_tier
        FROM ranked r
        JOIN (SELECT DISTINCT ON (id) id, home_country FROM accounts) a ON a.id = r.account_id
        JOIN (SELECT DISTINCT ON (id) id, risk_tier FROM merchants) m ON m.id = r.merchant_id
        WHERE r.id IS NOT NULL AND r.account_id IS NOT NULL AND r.merchant_id IS NOT NULL
          AND r.event_time IS NOT NULL AND r.amount IS NOT NULL AND r.currency IS NOT NULL
          AND r.copy_number = 1 AND r.amount > 0 AND r.currency IN ('USD', 'GBP', 'CAD', 'EUR')
    ),
    hist AS (
        SELECT v.id,
               (SELECT count(*) FROM valid p
                 WHERE p.account_id = v.account_id
                   AND p.event_time >= v.event_time - INTERVAL 3600 SECOND
                   AND p.event_time < v.event_time) AS account_tx_count_1h,
               (SELECT count(*) FROM valid p
                 WHERE p.account_id = v.account_id
                   AND p.event_time >= v.event_time - INTERVAL 2592000 SECOND
                   AND p.event_time < v.event_time) AS n30,
               (SELECT sum(p.amount) FROM valid p
                 WHERE p.account_id = v.account_id
                   AND p.event_time >= v.event_time - INTERVAL 2592000 SECOND
                   AND p.event_time < v.event_time) AS s30
        FROM valid v
    )
    SELECT v.id, v.account_id, v.merchant_id, v.event_time, CAST(v.amount AS DOUBLE) AS amount,
           v.currency, v.channel, v.country, v.region, v.device_id, v.ip_hash, v.is_fraud, v.scenario,
           sin(2 * pi() * (hour(timezone('UTC', v.event_time)) + minute(timezone('UTC', v.event_time)) / 60.0) / 24) AS hour_sin,
           cos(2 * pi() * (hour(timezone('UTC', v.event_time)) + minute(timezone('UTC', v.event_time)) / 60.0) / 24) AS hour_cos,
           h.account_tx_count_1h,
           CASE WHEN h.n30 > 0 THEN CAST(h.s30 AS DOUBLE) / h.n30 ELSE 0.0 END AS account_avg_amount_30d,
           CASE WHEN h.n30 > 0 AND CAST(h.s30 AS DOUBLE) / h.n30 > 0
                THEN CAST(v.amount AS DOUBLE) / (CAST(h.s30 AS DOUBLE) / h.n30) ELSE 1.0 END AS amount_to_avg_ratio,
           CAST(v.country <> v.home_country AS BIGINT) AS country_mismatch,
           CASE v.risk_tier WHEN 'low' THEN 0.1 WHEN 'medium' THEN 0.5 WHEN 'high' THEN 0.9 END AS merchant_risk_score,
           '1.0.0' AS feature_version,
           CAST(timezone('UTC', v.event_time) AS DATE) AS event_date
    FROM valid v JOIN hist h ON h.id = v.id
)
SELECT f.id, f.account_id, f.event_time, t.amount, f.account_avg_amount_30d, f.amount_to_avg_ratio
FROM f JOIN (SELECT DISTINCT ON (id) id, amount FROM transactions WHERE amount IS NOT NULL ORDER BY id, event_time NULLS FIRST) t
  ON t.id = f.id
