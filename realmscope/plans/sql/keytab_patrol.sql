-- Inspect every keytab file for loose modes, unreadable or foreign entries and old keys.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), hosts AS (
    SELECT *, regexp_replace(lower(trim(hostname, ' ')), '\.$', '') AS name,
        regexp_replace(lower(trim(reverse_name, ' ')), '\.$', '') AS reverse
    FROM host_facts
), entries AS (
    SELECT s.*, k.kvno AS kdc_kvno, name,
        lower(nullif(regexp_extract(s.principal, '^[^/@]+/([^/@]+)@[^@]+$', 1), '')) AS made_for,
        list(s.kvno) OVER (PARTITION BY s.host_id, file_path, s.principal) AS versions
    FROM scan s LEFT JOIN kdc k ON k.principal = s.principal
        LEFT JOIN hosts h ON h.host_id = s.host_id
)
SELECT host_id, file_path, count(principal) AS entries,
    bool_or(coalesce(file_mode, '') NOT IN ('400', '0400')) AS loose_mode,
    bool_or(principal IS NULL OR kvno IS NULL) AS unreadable,
    bool_or(principal IS NOT NULL AND kdc_kvno IS NULL) AS unknown_principal,
    bool_or((made_for <> name) IS TRUE) AS foreign_host,
    bool_or(kdc_kvno IS NOT NULL AND NOT list_contains(versions, kdc_kvno)) AS wrong_kvno,
    NOT (loose_mode OR unreadable OR unknown_principal OR foreign_host OR wrong_kvno) AS healthy
FROM entries GROUP BY host_id, file_path
