-- Check that host names and addresses map one to one, forwards and in reverse.
WITH hosts AS (
    SELECT *, regexp_replace(lower(trim(hostname, ' ')), '\.$', '') AS name,
        regexp_replace(lower(trim(reverse_name, ' ')), '\.$', '') AS reverse
    FROM host_facts
), cleaned AS (
    SELECT host_id, ip, nullif(name, '') AS hostname, nullif(reverse, '') AS reverse FROM hosts
), judged AS (
    SELECT host_id, hostname, ip, hostname IS NULL AS no_name,
        hostname IS NOT NULL AND ip IS NULL AS no_forward, ip IS NOT NULL
            AND reverse IS NULL AS no_reverse,
        hostname <> reverse AS reverse_differs,
        (SELECT count(DISTINCT o.ip) FROM cleaned o WHERE o.hostname = h.hostname) > 1
            AS name_many_ips,
        (SELECT count(DISTINCT o.hostname) FROM cleaned o WHERE o.ip = h.ip) > 1 AS ip_many_names
    FROM cleaned h
)
SELECT host_id, finding, hostname, ip
FROM judged UNPIVOT (found FOR finding IN (
    no_name, no_forward, no_reverse, reverse_differs, name_many_ips, ip_many_names))
WHERE found
