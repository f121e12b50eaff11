-- Up to ten explanation factors per stored score, largest absolute contribution first.
WITH c AS (
    SELECT s.id AS score_id, u.idx, CAST(u.v AS DOUBLE) AS contribution
    FROM risk_scores s,
         LATERAL (SELECT unnest(s.contributions) AS v, generate_subscripts(s.contributions, 1) AS idx) u
    WHERE u.v IS NOT NULL AND u.idx <= 8
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY abs(contribution) DESC, idx) AS position
    FROM c
)
SELECT score_id, CAST(position AS INTEGER) AS position,
       (['amount', 'hour_sin', 'hour_cos', 'account_tx_count_1h', 'account_avg_amount_30d',
         'amount_to_avg_ratio', 'country_mismatch', 'merchant_risk_score'])[idx] AS feature,
       (['Transaction amount', 'Time of day (sine)', 'Time of day (cosine)', 'Recent transaction frequency',
         'Typical account amount', 'Amount compared with account average',
         'Country differs from account home', 'Merchant risk tier'])[idx] AS label,
       CASE WHEN contribution >= 0 THEN 'higher' ELSE 'lower' END AS direction,
       contribution
FROM r
WHERE position <= 10
