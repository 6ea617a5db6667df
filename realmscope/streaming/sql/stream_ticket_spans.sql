-- Maintain the spans in which a principal holds a renewable login on a host.
WITH trail AS (SELECT DISTINCT * FROM auth_messages WHERE received_at <= ts + INTERVAL 1 HOUR),
    logins AS (
    SELECT principal, host_id, ts, message_id,
        (ts < lag(ts) OVER (PARTITION BY principal, host_id ORDER BY ts,
        message_id) + INTERVAL 7 DAY)
            IS NOT TRUE AS opens
    FROM trail WHERE msg_type = 'AS_REP' AND error_code IS NULL AND principal IS NOT NULL
        AND host_id IS NOT NULL
), spans AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY principal, host_id ORDER BY ts, message_id) AS span
        FROM logins
)
SELECT principal, host_id, min(ts) AS span_start, max(ts) + INTERVAL 7 DAY AS span_end,
    count(*) AS logins
FROM spans GROUP BY principal, host_id, span
