-- Group the hosts that shared keytabs tie together.
WITH RECURSIVE scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS peer FROM scan a JOIN scan b USING (principal)
), reached(origin, host_id) AS (
    SELECT host_id, host_id FROM links GROUP BY host_id HAVING host_id = min(peer)
    UNION
    SELECT origin, peer FROM reached JOIN links USING (host_id)
), members AS (
    SELECT host_id, min(origin) AS group_id FROM reached GROUP BY host_id
), sizes AS (
    SELECT group_id, count(DISTINCT host_id) AS group_hosts,
        count(DISTINCT principal) AS group_principals
    FROM members JOIN scan USING (host_id) GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
