-- Ordered audit log per alert: creation, accepted status changes, accepted decisions.
WITH RECURSIVE alerts AS (SELECT id AS score_id, scored_at FROM risk_scores WHERE probability >= threshold),
cmds AS (
    SELECT c.*, c.score_id IN (SELECT score_id FROM alerts) AS has_alert,
           row_number() OVER (PARTITION BY c.score_id ORDER BY c.requested_at, c.action_id) AS k
    FROM (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE kind = 'status' ORDER BY action_id) c
),
walk AS (
    SELECT DISTINCT score_id, CAST(0 AS BIGINT) AS k, 'open' AS state FROM cmds
    UNION ALL
    SELECT w.score_id, w.k + 1,
           CASE WHEN (w.state, c.target_status) IN (('open', 'in_review'), ('open', 'closed'), ('in_review', 'open'),
                                                   ('in_review', 'closed'), ('closed', 'open'))
                THEN c.target_status ELSE w.state END
    FROM walk w JOIN cmds c ON c.score_id = w.score_id AND c.k = w.k + 1
),
changes AS (
    SELECT c.action_id, c.score_id, c.target_status,
           CASE WHEN c.has_alert THEN w.state END AS from_status,
           coalesce(c.has_alert AND (w.state, c.target_status) IN (('open', 'in_review'), ('open', 'closed'),
                    ('in_review', 'open'), ('in_review', 'closed'), ('closed', 'open')), false) AS accepted,
           c.actor_ref, c.requested_at
    FROM cmds c JOIN walk w ON w.score_id = c.score_id AND w.k = c.k - 1
),
decided AS (
    SELECT d.action_id, d.score_id, d.outcome, d.note, d.actor_ref, d.requested_at,
           coalesce(d.score_id IN (SELECT score_id FROM alerts)
                    AND d.outcome IN ('confirmed_fraud', 'legitimate', 'needs_review')
                    AND (d.note IS NULL OR length(d.note) <= 2000), false) AS accepted
    FROM (SELECT DISTINCT ON (action_id) * FROM review_actions WHERE kind = 'decision' ORDER BY action_id) d
),
events AS (
    SELECT score_id, 'created' AS event_type, CAST(NULL AS VARCHAR) AS from_status, 'open' AS to_status,
           CAST(NULL AS VARCHAR) AS outcome,
           CAST(NULL AS VARCHAR) AS action_id, 'system' AS actor_ref, scored_at AS created_at, 0 AS rnk
    FROM alerts
    UNION ALL
    SELECT score_id, CASE WHEN target_status = 'open' THEN 'reopened' ELSE 'status_changed' END,
           from_status, target_status, NULL, action_id, actor_ref, requested_at, 1
    FROM changes WHERE accepted
    UNION ALL
    SELECT score_id, 'decision_recorded', NULL, NULL, outcome, action_id, actor_ref, requested_at, 1
    FROM decided WHERE accepted
)
SELECT score_id,
       CAST(row_number() OVER (PARTITION BY score_id ORDER BY created_at, rnk, action_id NULLS FIRST) AS INTEGER) AS position,
       event_type, from_status, to_status, outcome, action_id, actor_ref, created_at
FROM events
