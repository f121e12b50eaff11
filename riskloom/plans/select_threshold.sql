-- Highest-recall threshold whose precision reaches 0.7, else 0.5.
WITH lab AS (
    SELECT id, bool_or(coalesce(is_fraud, false)) AS label FROM transactions WHERE id IS NOT NULL GROUP BY id
),
s AS (SELECT r.probability, l.label FROM risk_scores r JOIN lab l ON l.id = r.transaction_id),
p AS (
    SELECT probability, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
    FROM s GROUP BY probability
),
c AS (
    SELECT probability,
           sum(pos) OVER (ORDER BY probability DESC) AS tp,
           sum(neg) OVER (ORDER BY probability DESC) AS fp,
           sum(pos) OVER () AS positives
    FROM p
),
curve AS (SELECT probability, tp / (tp + fp) AS prec, tp / positives AS rec FROM c),
best AS (
    SELECT CAST(probability AS DOUBLE) AS threshold, prec, rec FROM curve
    WHERE prec >= 0.7 ORDER BY rec DESC, probability ASC LIMIT 1
),
fb AS (
    SELECT coalesce(count(*) FILTER (WHERE label AND probability >= 0.5) /
                    nullif(count(*) FILTER (WHERE probability >= 0.5), 0), 0.0) AS prec,
           coalesce(count(*) FILTER (WHERE label AND probability >= 0.5) /
                    nullif(count(*) FILTER (WHERE label), 0), 0.0) AS rec
    FROM s
)
SELECT 0.7 AS minimum_precision,
       coalesce((SELECT threshold FROM best), 0.5) AS threshold,
       coalesce((SELECT prec FROM best), (SELECT prec FROM fb)) AS "precision",
       coalesce((SELECT rec FROM best), (SELECT rec FROM fb)) AS recall,
       (SELECT count(*) FROM best) = 0 AS fallback
