-- Follow live attempts through the six messages and close each as complete or expired.
WITH trail AS (SELECT DISTINCT * FROM auth_messages WHERE received_at <= ts + INTERVAL 1 HOUR),
    granted AS (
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
), limited AS (
    SELECT flow_id, as_req_at, [t FOR t IN times IF t <= as_req_at + INTERVAL 60 SECOND] AS reached
    FROM progress WHERE as_req_at IS NOT NULL
)
SELECT flow_id, as_req_at AS started_at, len(reached)::INT AS steps_reached,
    reached[-1] AS last_step_at,
    CASE WHEN len(reached) = 6 THEN 'complete' ELSE 'expired' END AS outcome
FROM limited
