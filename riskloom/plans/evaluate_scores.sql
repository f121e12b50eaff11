-- Confusion counts of the stored scores at their own thresholds.
WITH lab AS (
    SELECT id, bool_or(coalesce(is_fraud, false)) AS label FROM transactions WHERE id IS NOT NULL GROUP BY id
),
s AS (SELECT r.probability >= r.threshold AS predicted, l.label FROM risk_scores r JOIN lab l ON l.id = r.transaction_id),
k AS (
    SELECT count(*) FILTER (WHERE predicted AND label) AS tp,
           count(*) FILTER (WHERE predicted AND NOT label) AS fp,
           count(*) FILTER (WHERE NOT predicted AND NOT label) AS tn,
           count(*) FILTER (WHERE NOT predicted AND label) AS fn
    FROM s
)
SELECT tp, fp, tn, fn, tp + fp AS alert_volume,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
FROM k
