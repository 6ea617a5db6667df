-- Plan the repair of keytabs whose version differs from the KDC's, and book it.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), inventory AS (
    SELECT host_id, file_path, principal, max(kvno) AS old_kvno FROM scan
        WHERE principal IS NOT NULL GROUP BY ALL
)
SELECT inventory.*,
    CASE WHEN kvno IS NULL THEN 'remove' WHEN old_kvno = kvno THEN 'keep' WHEN old_kvno > kvno
        THEN 'review'
        ELSE 'ship' END AS action,
    CASE WHEN kvno IS NOT NULL THEN greatest(old_kvno, kvno) END AS new_kvno
FROM inventory LEFT JOIN kdc USING (principal)
