-- Work out which service principals to create and which keytabs to distribute.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), hosts AS (
    SELECT *, regexp_replace(lower(trim(hostname, ' ')), '\.$', '') AS name,
        regexp_replace(lower(trim(reverse_name, ' ')), '\.$', '') AS reverse
    FROM host_facts
), needed AS (
    SELECT DISTINCT host_id, service_role,
        CASE WHEN name LIKE '%.%' THEN service_role || '/' || name || '@' || realm END AS principal
    FROM (SELECT *, unnest(service_roles) AS service_role FROM hosts) WHERE service_role IS NOT NULL
)
SELECT n.*,
    CASE WHEN n.principal IS NULL THEN 'blocked' WHEN k.principal IS NULL THEN 'create'
        WHEN disabled THEN 'enable'
        WHEN EXISTS (SELECT 1 FROM scan s
            WHERE s.host_id = n.host_id AND s.principal = n.principal AND s.kvno = k.kvno)
                THEN 'ready'
        ELSE 'distribute' END AS action
FROM needed n LEFT JOIN kdc k ON k.principal = n.principal
