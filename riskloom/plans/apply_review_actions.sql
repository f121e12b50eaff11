-- Current state of every alert after the accepted commands.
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
moves AS (
    SELECT score_id, count(*) AS n, arg_max(target_status, (requested_at, action_id)) AS status,
           max(requested_at) AS changed_at
    FROM changes WHERE accepted GROUP BY score_id
),
decs AS (
    SELECT score_id, count(*) AS n, arg_max(outcome, (requested_at, action_id)) AS latest_outcome
    FROM decided WHERE accepted GROUP BY score_id
)
SELECT a.score_id, coalesce(m.status, 'open') AS status, coalesce(m.changed_at, a.scored_at) AS status_changed_at,
       coalesce(d.n, 0) AS decisions, d.latest_outcome,
       1 + coalesce(m.n, 0) + coalesce(d.n, 0) AS history_events
FROM alerts a LEFT JOIN moves m ON m.score_id = a.score_id LEFT JOIN decs d ON d.score_id = a.score_id
