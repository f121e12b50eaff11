-- Scores and alerts per UTC day of scored_at.
SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS scores,
       count(*) FILTER (WHERE probability >= threshold) AS alerts
FROM risk_scores
GROUP BY 1
