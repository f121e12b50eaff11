-- Every transaction row with its position among the rows of its id.
WITH r AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY id
        ORDER BY event_time NULLS FIRST, id NULLS FIRST, account_id NULLS FIRST, merchant_id NULLS FIRST,
                 event_time NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, channel NULLS FIRST,
                 country NULLS FIRST, region NULLS FIRST, device_id NULLS FIRST, ip_hash NULLS FIRST,
                 is_fraud NULLS FIRST, scenario NULLS FIRST) AS copy_number
    FROM transactions t
)
SELECT id, account_id, event_time, amount, CAST(copy_number AS INTEGER) AS copy_number, copy_number > 1 AS is_duplicate
FROM r
