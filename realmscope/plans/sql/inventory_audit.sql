-- Run the data quality rules over the host inventory and the keytab scans.
WITH judged(rule, host_id, passed) AS (
    SELECT 'hostname_present', host_id, hostname IS NOT NULL FROM host_facts
    UNION ALL SELECT 'hostname_format', host_id, hostname SIMILAR TO '[a-z0-9-]+(\.[a-z0-9-]+)+'
        FROM host_facts
    UNION ALL SELECT 'ip_unique', host_id, count(*) OVER (PARTITION BY ip) = 1 FROM host_facts
        WHERE ip IS NOT NULL
    UNION ALL SELECT 'clock_in_range', host_id, clock_offset_ms BETWEEN -300000 AND 300000
        FROM host_facts
    UNION ALL SELECT 'rdns_off', host_id, NOT rdns FROM host_facts
    UNION ALL SELECT 'principal_present', host_id, principal IS NOT NULL FROM keytab_scans
    UNION ALL SELECT 'mode_allowed', host_id, file_mode IN ('400', '0400') FROM keytab_scans
    UNION ALL SELECT 'host_known', host_id, host_id IN (SELECT host_id FROM host_facts)
        FROM keytab_scans
    UNION ALL SELECT unnest(['hostname_present', 'hostname_format', 'ip_unique', 'clock_in_range',
        'rdns_off',
        'principal_present', 'mode_allowed', 'host_known']), NULL, NULL
)
SELECT rule, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed,
    min(host_id) FILTER (NOT passed) AS example_host_id
FROM judged GROUP BY rule
