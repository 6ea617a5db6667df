-- List the enabled principals whose key is overdue for rotation, and the hosts it would touch.
WITH scan AS (
    SELECT * FROM keytab_scans QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), keys AS (
    SELECT principal, tenant, kvno, (
        SELECT max(ts) FROM kadmin_log k
        WHERE k.principal = d.principal AND succeeded AND command IN ('addprinc', 'ktadd', 'cpw')
            AND ts <= TIMESTAMP '2026-03-22'
    ) AS keyed_at
    FROM principal_dump d WHERE kdc = 'kdc01' AND NOT disabled
)
SELECT *, date_sub('day', keyed_at, TIMESTAMP '2026-03-22')::INTEGER AS age_days,
    (SELECT count(DISTINCT host_id) FROM scan s WHERE s.principal = keys.principal) AS hosts
FROM keys WHERE keyed_at IS NULL OR keyed_at + INTERVAL 180 DAY < TIMESTAMP '2026-03-22'
