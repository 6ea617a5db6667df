-- Show what restoring the KDC from a backup would undo, and how many hosts it would hit.
WITH changes AS (
    SELECT DISTINCT * FROM kadmin_log
    WHERE succeeded AND command IN ('addprinc', 'ktadd', 'cpw', 'delprinc')
), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), principals AS (
    SELECT principal, count(*) FILTER (ts > TIMESTAMP '2026-03-15') AS lost_changes,
        last(command ORDER BY ts, change_id) FILTER (ts <= TIMESTAMP '2026-03-15') <> 'delprinc'
            AS backed_up,
        last(command ORDER BY ts, change_id) <> 'delprinc' AS alive
    FROM changes GROUP BY principal
)
SELECT principal, lost_changes,
    CASE WHEN backed_up AND alive THEN 'key_rolled_back' WHEN alive THEN 'lost'
        WHEN backed_up THEN 'revived' ELSE 'none' END AS effect,
    (SELECT count(DISTINCT host_id) FROM scan s WHERE s.principal = p.principal) AS hosts
FROM principals p WHERE lost_changes > 0
