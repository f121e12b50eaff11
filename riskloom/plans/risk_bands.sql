-- Risk band of every stored score.
SELECT id, probability,
       CASE WHEN probability < 0.3 THEN 'low'
            WHEN probability < 0.7 THEN 'medium'
            WHEN probability < 0.9 THEN 'high'
            ELSE 'critical' END AS risk_band
FROM risk_scores
