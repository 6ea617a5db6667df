-- Show what appeared in and vanished from each host's keytabs since the scan before.
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY host_id ORDER BY scanned_at DESC) AS age
    FROM keytab_scans QUALIFY count(DISTINCT scanned_at) OVER (PARTITION BY host_id) >= 2
)
SELECT host_id, file_path, file_mode, principal, kvno, enctype,
    count(*) FILTER (age = 2) AS copies_before, count(*) FILTER (age = 1) AS copies_after,
    CASE WHEN copies_before = 0 THEN 'added' WHEN copies_after = 0 THEN 'removed'
        ELSE 'recounted' END AS drift
FROM aged GROUP BY host_id, file_path, file_mode, principal, kvno, enctype
HAVING copies_before <> copies_after
