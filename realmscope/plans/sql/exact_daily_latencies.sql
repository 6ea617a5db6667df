-- All reply latencies of each server and day, in microseconds.
SELECT server, ts::DATE AS day, list(latency_us) AS latencies
FROM (
    SELECT q.server, q.ts, min(epoch_us(r.ts) - epoch_us(q.ts)) AS latency_us
    FROM auth_messages q
    JOIN auth_messages r ON r.flow_id = q.flow_id AND r.server = q.server
        AND r.msg_type = replace(q.msg_type, '_REQ', '_REP')
        AND r.ts BETWEEN q.ts AND q.ts + INTERVAL 30 SECOND
    WHERE q.msg_type IN ('AS_REQ', 'TGS_REQ', 'AP_REQ')
    GROUP BY q.message_id, q.server, q.ts)
GROUP BY ALL
