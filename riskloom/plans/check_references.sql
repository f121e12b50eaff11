-- Every transaction row with whether its account and merchant exist.
SELECT t.id, t.account_id, t.merchant_id,
       EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.account_id) AS account_known,
       EXISTS (SELECT 1 FROM merchants m WHERE m.id = t.merchant_id) AS merchant_known
FROM transactions t
