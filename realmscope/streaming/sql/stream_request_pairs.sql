-- Match requests with replies as they arrive, and report those that get none in time.
WITH trail AS (SELECT DISTINCT * FROM auth_messages WHERE received_at <= ts + INTERVAL 1 HOUR)
SELECT q.message_id AS request_id, r.message_id AS reply_id, epoch_us(r.ts)
    - epoch_us(q.ts) AS latency_us,
    CASE WHEN r.message_id IS NOT NULL THEN r.error_code IS NOT NULL END AS refused
FROM trail q
LEFT JOIN trail r ON r.flow_id = q.flow_id AND r.server = q.server
    AND r.msg_type = replace(q.msg_type, '_REQ', '_REP')
    AND r.ts BETWEEN q.ts AND q.ts + INTERVAL 30 SECOND
WHERE q.msg_type IN ('AS_REQ', 'TGS_REQ', 'AP_REQ')
