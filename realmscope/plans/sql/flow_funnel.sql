-- Show per day how many attempts survive each protocol step.
WITH trail AS (SELECT DISTINCT * FROM auth_messages), granted AS (
    SELECT flow_id, msg_type, ts FROM trail WHERE error_code IS NULL
), step1 AS (
    SELECT flow_id, min(ts) FILTER (msg_type = 'AS_REQ' AND error_code IS NULL) AS as_req_at
    FROM trail WHERE flow_id IS NOT NULL GROUP BY flow_id
), step2 AS (
    SELECT s.*, min(ts) FILTER (msg_type = 'AS_REP' AND ts >= as_req_at) AS as_rep_at
    FROM step1 s LEFT JOIN granted USING (flow_id) GROUP BY ALL
), step3 AS (
    SELECT s.*, min(ts) FILTER (msg_type = 'TGS_REQ' AND ts >= as_rep_at) AS tgs_req_at
    FROM step2 s LEFT JOIN granted USING (flow_id) GROUP BY ALL
), step4 AS (
    SELECT s.*, min(ts) FILTER (msg_type = 'TGS_REP' AND ts >= tgs_req_at) AS tgs_rep_at
    FROM step3 s LEFT JOIN granted USING (flow_id) GROUP BY ALL
), step5 AS (
    SELECT s.*, min(ts) FILTER (msg_type = 'AP_REQ' AND ts >= tgs_rep_at) AS ap_req_at
    FROM step4 s LEFT JOIN granted USING (flow_id) GROUP BY ALL
), step6 AS (
    SELECT s.*, min(ts) FILTER (msg_type = 'AP_REP' AND ts >= ap_req_at) AS ap_rep_at
    FROM step5 s LEFT JOIN granted USING (flow_id) GROUP BY ALL
), progress AS (
    SELECT *, [as_req_at, as_rep_at, tgs_req_at, tgs_rep_at, ap_req_at, ap_rep_at] AS times
        FROM step6
), counted AS (
    SELECT as_req_at::DATE AS day, step::INT AS step,
        ['AS_REQ', 'AS_REP', 'TGS_REQ', 'TGS_REP', 'AP_REQ', 'AP_REP'][step] AS msg_type,
        count(times[step]) AS flows
    FROM progress, range(1, 7) numbers(step) WHERE as_req_at IS NOT NULL GROUP BY ALL
)
SELECT *, flows / nullif(lag(flows) OVER (PARTITION BY day ORDER BY step), 0) AS step_ratio
    FROM counted
