-- Transactions with a known account and merchant, with home location and tier.
SELECT t.id, t.account_id, t.merchant_id, t.event_time, t.amount, t.country, a.home_country, a.home_region, m.risk_tier
FROM transactions t
JOIN (SELECT DISTINCT ON (id) id, home_country, home_region FROM accounts) a ON a.id = t.account_id
JOIN (SELECT DISTINCT ON (id) id, risk_tier FROM merchants) m ON m.id = t.merchant_id
