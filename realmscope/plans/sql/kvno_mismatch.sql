-- Show per principal how many hosts match, trail or lead the KDC's key version.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), held AS (
    SELECT principal, host_id, max(kvno) AS version FROM scan
    WHERE principal IS NOT NULL AND kvno IS NOT NULL GROUP BY ALL
)
SELECT principal, kvno AS kdc_kvno, count(host_id) AS hosts,
    count(*) FILTER (version < kvno) AS hosts_stale,
    count(*) FILTER (version > kvno) AS hosts_ahead,
    CASE WHEN kvno IS NULL THEN 'orphan' WHEN hosts = 0 THEN 'missing'
        WHEN hosts_stale > 0 AND hosts_ahead > 0 THEN 'mixed' WHEN hosts_stale > 0 THEN 'stale'
        WHEN hosts_ahead > 0 THEN 'ahead' ELSE 'match' END AS status
FROM held FULL JOIN kdc USING (principal) GROUP BY principal, kvno
