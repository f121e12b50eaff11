-- Per model version: confusion at stored thresholds and average precision.
WITH lab AS (
    SELECT id, bool_or(coalesce(is_fraud, false)) AS label FROM transactions WHERE id IS NOT NULL GROUP BY id
),
s AS (
    SELECT r.model_version_id, r.probability, r.probability >= r.threshold AS predicted, l.label
    FROM risk_scores r JOIN lab l ON l.id = r.transaction_id
),
k AS (
    SELECT model_version_id, count(*) AS scores,
           count(*) FILTER (WHERE predicted AND label) AS tp,
           count(*) FILTER (WHERE predicted AND NOT label) AS fp,
           count(*) FILTER (WHERE NOT predicted AND NOT label) AS tn,
           count(*) FILTER (WHERE NOT predicted AND label) AS fn
    FROM s GROUP BY model_version_id
),
p AS (
    SELECT model_version_id, probability,
           count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
    FROM s GROUP BY model_version_id, probability
),
c AS (
    SELECT model_version_id, pos, neg,
           sum(pos) OVER (PARTITION BY model_version_id ORDER BY probability DESC) AS tp,
           sum(neg) OVER (PARTITION BY model_version_id ORDER BY probability DESC) AS fp
    FROM p
),
ap AS (
    SELECT model_version_id,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
    FROM c GROUP BY model_version_id
)
SELECT k.model_version_id, k.scores, k.tp, k.fp, k.tn, k.fn, k.tp + k.fp AS alert_volume,
       coalesce(k.tp / nullif(k.tp + k.fp, 0), 0.0) AS "precision",
       coalesce(k.tp / nullif(k.tp + k.fn, 0), 0.0) AS recall,
       ap.average_precision
FROM k LEFT JOIN ap ON ap.model_version_id = k.model_version_id
