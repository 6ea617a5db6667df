-- Check every host's clock, name, lookups, keytab mode, key versions and cipher policy.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), hosts AS (
    SELECT *, regexp_replace(lower(trim(hostname, ' ')), '\.$', '') AS name,
        regexp_replace(lower(trim(reverse_name, ' ')), '\.$', '') AS reverse
    FROM host_facts
), keys AS (
    SELECT host_id, bool_and(coalesce(file_mode IN ('400', '0400'), false)) AS private,
        coalesce(list_contains(list(s.kvno), max(k.kvno)), false) AS up_to_date
    FROM scan s LEFT JOIN kdc k USING (principal) GROUP BY host_id, principal
), keytabs AS (
    SELECT host_id, bool_and(private) AS private, bool_and(up_to_date) AS up_to_date FROM keys
        GROUP BY host_id
)
SELECT host_id,
    coalesce(clock_offset_ms BETWEEN -300000 AND 300000, false) AS clock_ok,
    coalesce(ip IS NOT NULL AND name LIKE '%.%' AND name = reverse, false) AS fqdn_ok,
    rdns IS FALSE AS rdns_ok, private IS TRUE AS mode_ok, up_to_date IS TRUE AS kvno_ok,
    java_version IS NOT NULL AND (jce_policy IS TRUE
        OR (TRY_CAST(regexp_extract(java_version, '^1\.8\.0_(\d+)', 1)
            AS DOUBLE) < 152) IS NOT TRUE) AS jce_ok,
    CASE WHEN NOT clock_ok THEN 'clock' WHEN NOT fqdn_ok THEN 'fqdn' WHEN NOT rdns_ok THEN 'rdns'
        WHEN NOT mode_ok THEN 'mode' WHEN NOT kvno_ok THEN 'kvno' WHEN NOT jce_ok THEN 'jce'
        ELSE 'pass' END AS first_failed
FROM hosts LEFT JOIN keytabs USING (host_id)
