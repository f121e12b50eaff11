-- Precision and recall at every distinct stored probability.
WITH lab AS (
    SELECT id, bool_or(coalesce(is_fraud, false)) AS label FROM transactions WHERE id IS NOT NULL GROUP BY id
),
s AS (SELECT r.probability, l.label FROM risk_scores r JOIN lab l ON l.id = r.transaction_id),
p AS (
    SELECT probability, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
    FROM s GROUP BY probability
),
c AS (
    SELECT probability, pos,
           sum(pos) OVER (ORDER BY probability DESC) AS tp,
           sum(neg) OVER (ORDER BY probability DESC) AS fp,
           sum(pos) OVER () AS positives
    FROM p
)
SELECT probability AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS "precision",
       CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall
FROM c
