-- Each alert's first accepted decision within 48 hours of its score.
WITH alerts AS (
    SELECT id AS score_id, scored_at FROM risk_scores WHERE probability >= threshold
),
answers AS (
    SELECT a.score_id, arg_min(struct_pack(at := r.requested_at, outcome := r.outcome), (r.requested_at, r.action_id)) AS first
    FROM alerts a
    JOIN review_actions r ON r.score_id = a.score_id
    WHERE r.kind = 'decision' AND r.outcome IN ('confirmed_fraud', 'legitimate', 'needs_review')
      AND (r.note IS NULL OR length(r.note) <= 2000)
      AND r.requested_at BETWEEN a.scored_at AND a.scored_at + INTERVAL 48 HOUR
    GROUP BY a.score_id
)
SELECT score_id, scored_at, CASE WHEN first IS NULL THEN 'unanswered' ELSE 'answered' END AS result,
       first.at AS answered_at, first.outcome AS outcome,
       CAST(floor(epoch_us(first.at - scored_at) / 1000000) AS BIGINT) AS response_seconds
FROM alerts LEFT JOIN answers USING (score_id)
