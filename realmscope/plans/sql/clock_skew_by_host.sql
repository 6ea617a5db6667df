-- Measure each host's clock against the servers' and flag those past the limit.
WITH offsets AS (
    SELECT DISTINCT message_id, host_id, (epoch_us(client_ts) - epoch_us(ts)) / 1e6 AS s
    FROM auth_messages WHERE host_id IS NOT NULL AND client_ts IS NOT NULL
)
SELECT host_id, count(*) AS samples, count(*) FILTER (s > 300) AS ahead,
    count(*) FILTER (s < -300) AS behind,
    median(s) AS median_offset_s, max(abs(s)) AS max_abs_offset_s,
    CASE WHEN median(s) > 300 THEN 'ahead' WHEN median(s) < -300 THEN 'behind'
        ELSE 'ok' END AS status
FROM offsets GROUP BY host_id
