-- Emit five-minute failure rates per server, setting aside replies that came too late.
WITH answers AS (
    SELECT DISTINCT *, received_at > ts + INTERVAL 1 HOUR AS late FROM auth_messages
    WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP')
)
SELECT server, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    count(*) FILTER (NOT late) AS replies,
    count(error_code) FILTER (NOT late) AS failures, failures / nullif(replies, 0) AS failure_rate,
    count(*) FILTER (late) AS late_replies
FROM answers GROUP BY server, window_start
