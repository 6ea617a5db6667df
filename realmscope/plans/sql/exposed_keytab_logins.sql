-- For keytabs that lay open, find later logins from hosts that never held them.
WITH exposed AS (
    SELECT principal, min(scanned_at) AS exposed_since, count(DISTINCT host_id) AS exposed_hosts
    FROM keytab_scans WHERE principal IS NOT NULL AND file_mode NOT IN ('400', '0400')
        GROUP BY principal
), logins AS (
    SELECT DISTINCT message_id, principal, host_id, ts, host_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM keytab_scans s WHERE s.host_id = m.host_id AND s.principal = m.principal)
            AS stranger
    FROM auth_messages m WHERE msg_type = 'AS_REP' AND error_code IS NULL
)
SELECT e.*, count(message_id) AS logins, count(*) FILTER (stranger) AS foreign_logins,
    count(DISTINCT host_id) FILTER (stranger) AS foreign_hosts,
    min(ts) FILTER (stranger) AS first_foreign_at
FROM exposed e LEFT JOIN logins l ON l.principal = e.principal AND ts >= exposed_since
GROUP BY ALL
