-- Input rows per quarantine reason, plus valid, all seven listed.
WITH v AS (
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
    )
    SELECT id, account_id, merchant_id, event_time, amount, currency, channel, country, region,
           device_id, ip_hash, is_fraud, scenario,
           CASE
               WHEN id IS NULL OR account_id IS NULL OR merchant_id IS NULL OR event_time IS NULL
                    OR amount IS NULL OR currency IS NULL THEN 'missing_required_field'
               WHEN copy_number > 1 THEN 'duplicate_transaction'
               WHEN amount <= 0 THEN 'invalid_amount'
               WHEN currency NOT IN ('USD', 'GBP', 'CAD', 'EUR') THEN 'unsupported_currency'
               WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.account_id) THEN 'unknown_account'
               WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = r.merchant_id) THEN 'unknown_merchant'
           END AS quarantine_reason
    FROM ranked r
),
names(quarantine_reason) AS (
    VALUES ('missing_required_field'), ('duplicate_transaction'), ('invalid_amount'), ('unsupported_currency'),
           ('unknown_account'), ('unknown_merchant'), ('valid')
)
SELECT n.quarantine_reason,
       (SELECT count(*) FROM v WHERE coalesce(v.quarantine_reason, 'valid') = n.quarantine_reason) AS rows
FROM names n
