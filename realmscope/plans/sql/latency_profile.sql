-- Give exact reply latency quantiles per server and kind of request.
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
SELECT server, msg_type, count(*) AS requests, count(latency_us) AS answered,
    quantile_cont(latency_us / 1000, 0.5) AS p50_ms,
    quantile_cont(latency_us / 1000, 0.95) AS p95_ms,
    quantile_cont(latency_us / 1000, 0.99) AS p99_ms, max(latency_us / 1000) AS max_ms
FROM paired GROUP BY server, msg_type
