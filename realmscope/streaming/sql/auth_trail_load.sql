-- Load the trail into a daily table, merging late rows and quarantining unusable ones.
WITH trail AS (SELECT DISTINCT * FROM auth_messages)
SELECT ts::DATE AS event_day,
    CASE WHEN msg_type NOT IN ('AS_REQ', 'AS_REP', 'TGS_REQ', 'TGS_REP', 'AP_REQ', 'AP_REP')
        THEN 'unknown_type'
        WHEN flow_id IS NULL THEN 'no_flow' WHEN principal IS NULL THEN 'no_principal'
        WHEN ts > received_at + INTERVAL 5 MINUTE THEN 'from_future' ELSE 'accepted' END AS verdict,
    count(*) AS messages, count(*) FILTER (received_at::DATE > ts::DATE) AS late_messages,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM trail GROUP BY ALL
