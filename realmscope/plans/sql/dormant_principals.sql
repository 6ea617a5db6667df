-- Find unused principals whose keys still work, as candidates for disabling.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), scan AS (
    SELECT DISTINCT * FROM keytab_scans
        QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY host_id)
), named AS (
    SELECT unnest([principal, service]) AS name FROM auth_messages
    WHERE msg_type IN ('AS_REQ', 'TGS_REQ')
)
SELECT principal, tenant, modified_at,
    (SELECT count(DISTINCT host_id) FROM scan s WHERE s.principal = k.principal) AS keytab_hosts
FROM kdc k ANTI JOIN named ON name = principal
WHERE NOT disabled AND principal NOT LIKE 'krbtgt/%'
