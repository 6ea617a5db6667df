-- Measure per day how long clients wait for one KDC before they try the other.
WITH asked AS (
    SELECT flow_id, msg_type, server, min(ts) AS ts FROM auth_messages
    WHERE msg_type IN ('AS_REQ', 'TGS_REQ') AND server IN ('kdc01', 'kdc02') GROUP BY ALL
), failovers AS (
    SELECT a.ts::DATE AS day, a.server AS from_kdc, b.server AS to_kdc,
        (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS delay,
        EXISTS (
            SELECT 1 FROM auth_messages r
            WHERE r.flow_id = b.flow_id AND r.server = b.server AND r.error_code IS NULL
                AND r.msg_type = replace(b.msg_type, '_REQ', '_REP')
        ) AS granted
    FROM asked a JOIN asked b USING (flow_id, msg_type)
    WHERE (a.ts, a.server) < (b.ts, b.server)
)
SELECT day, from_kdc, to_kdc, count(*) AS failovers, count(*) FILTER (granted) AS rescued,
    avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM failovers GROUP BY ALL
