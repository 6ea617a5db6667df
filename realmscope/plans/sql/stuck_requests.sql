-- List the exchanges that were still waiting for a reply at a chosen moment.
WITH trail AS (
    SELECT DISTINCT * FROM auth_messages WHERE flow_id IS NOT NULL AND ts <= TIMESTAMP '2026-03-22'
)
SELECT flow_id, msg_type, min(ts) AS waiting_since,
    (epoch_us(TIMESTAMP '2026-03-22') - epoch_us(min(ts))) // 1000000 AS waited_seconds,
    count(*) AS open_requests, last(server ORDER BY ts, message_id) AS last_server
FROM trail q
WHERE msg_type IN ('AS_REQ', 'TGS_REQ', 'AP_REQ') AND NOT EXISTS (
    SELECT 1 FROM trail r
    WHERE r.flow_id = q.flow_id AND r.msg_type = replace(q.msg_type, '_REQ', '_REP')
        AND r.ts >= q.ts)
GROUP BY flow_id, msg_type
HAVING min(ts) + INTERVAL 60 SECOND < TIMESTAMP '2026-03-22'
