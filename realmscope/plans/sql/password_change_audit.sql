-- Show which administrators changed passwords of principals that log in with keytabs.
WITH commands AS (
    SELECT DISTINCT *, succeeded AND EXISTS (
        SELECT 1 FROM keytab_scans s WHERE s.principal = k.principal AND scanned_at <= ts
    ) AS risky
    FROM kadmin_log k WHERE command = 'cpw'
)
SELECT issued_by, count(*) FILTER (succeeded) AS changes,
    count(*) FILTER (NOT succeeded) AS refused, count(*) FILTER (risky) AS risky_changes,
    count(DISTINCT principal) FILTER (risky) AS principals_at_risk,
    max(ts) FILTER (risky) AS last_risky_at
FROM commands GROUP BY issued_by
