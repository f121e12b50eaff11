-- The serving model (latest activated active model) and its metrics.
WITH m AS (
    SELECT * FROM model_versions WHERE status = 'active'
    ORDER BY activated_at DESC NULLS LAST, id DESC LIMIT 1
),
f AS (
    SELECT *, list_has_all(map_keys(metrics), ['precision', 'recall', 'pr_auc', 'true_positive',
              'false_positive', 'true_negative', 'false_negative', 'alert_volume']) AS ok
    FROM m
)
SELECT id, name, version, feature_version, threshold, activated_at, ok AS metrics_available,
       CASE WHEN ok THEN metrics['precision'] END AS "precision",
       CASE WHEN ok THEN metrics['recall'] END AS recall,
       CASE WHEN ok THEN metrics['pr_auc'] END AS pr_auc,
       CASE WHEN ok THEN CAST(round(metrics['true_positive']) AS BIGINT) END AS true_positive,
       CASE WHEN ok THEN CAST(round(metrics['false_positive']) AS BIGINT) END AS false_positive,
       CASE WHEN ok THEN CAST(round(metrics['true_negative']) AS BIGINT) END AS true_negative,
       CASE WHEN ok THEN CAST(round(metrics['false_negative']) AS BIGINT) END AS false_negative,
       CASE WHEN ok THEN CAST(round(metrics['alert_volume']) AS BIGINT) END AS alert_volume
FROM f
