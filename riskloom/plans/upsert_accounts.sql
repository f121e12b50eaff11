-- Accounts with change records applied by key, latest change winning.
WITH latest AS (
    SELECT * FROM (
        SELECT u.*, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC) AS rn FROM account_updates u
    ) WHERE rn = 1
)
SELECT id, external_ref, home_country, home_region, opened_at, segment
FROM accounts WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, external_ref, home_country, home_region, opened_at, segment FROM latest
