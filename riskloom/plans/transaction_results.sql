-- Scoring outcome of every distinct stored transaction id.
WITH ids AS (SELECT DISTINCT id FROM transactions WHERE id IS NOT NULL),
s AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, id DESC) AS rn
    FROM risk_scores
)
SELECT ids.id AS transaction_id,
       CASE WHEN s.id IS NULL THEN 'unscored' ELSE 'scored' END AS result,
       s.id AS score_id, s.model_version_id, s.probability,
       CASE WHEN s.id IS NOT NULL THEN s.probability >= s.threshold END AS alert,
       CASE WHEN s.probability >= s.threshold THEN s.id END AS alert_id
FROM ids LEFT JOIN s ON s.transaction_id = ids.id AND s.rn = 1
