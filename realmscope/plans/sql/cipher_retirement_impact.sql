-- List what has to be done on which host before DES, 3DES and RC4 can be switched off.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
)
SELECT host_id, principal,
    CASE WHEN coalesce(len([e FOR e IN enctypes IF e ILIKE 'aes%']), 0) = 0 THEN 'rekey'
        WHEN count(*) FILTER (enctype ILIKE 'aes%') = 0 THEN 'export'
        WHEN TRY_CAST(regexp_extract(java_version, '^1\.8\.0_(\d+)', 1) AS DOUBLE) < 152
            AND jce_policy IS NOT TRUE THEN 'install_policy' END AS remedy
FROM scan JOIN kdc USING (principal, kvno) LEFT JOIN host_facts USING (host_id)
WHERE NOT disabled
GROUP BY host_id, principal, enctypes, java_version, jce_policy HAVING remedy IS NOT NULL
