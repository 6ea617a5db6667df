-- Pair every request with its first reply and latency, keeping the unanswered ones.
WITH trail AS (SELECT DISTINCT * FROM auth_messages), paired AS (
    SELECT q.*, r.message_id AS reply_id, r.error_code AS reply_code,
        epoch_us(r.ts) - epoch_us(q.ts) AS latency_us
    FROM trail q
    LEFT JOIN trail r ON r.flow_id = q.flow_id AND r.server = q.server
        AND r.msg_type = replace(q.msg_type, '_REQ', '_REP')
        AND r.ts BETWEEN q.ts AND q.ts + INTERVAL 30 SECOND
    WHERE q.msg_type IN ('AS_REQ', 'TGS_REQ', 'AP_REQ')
    QUALIFY row_number() OVER (PARTITION BY q.message_id ORDER BY r.ts, r.message_id) = 1
)
SELECT message_id AS request_id, reply_id, latency_us,
    CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN reply_code IS NULL THEN 'granted'
        ELSE 'refused' END AS outcome,
    EXISTS (SELECT 1 FROM trail t
        WHERE t.flow_id = p.flow_id AND t.msg_type = p.msg_type AND t.ts > p.ts) AS retried
FROM paired p
