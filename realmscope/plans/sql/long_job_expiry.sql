-- List long jobs started without a keytab, and when their seven-day login runs out.
WITH runs AS (
    SELECT *, coalesce(finished_at, TIMESTAMP '2026-03-22') AS ended_at,
        (SELECT max(ts) FROM auth_messages m
            WHERE msg_type = 'AS_REP' AND error_code IS NULL AND m.principal = r.principal
                AND m.host_id = r.host_id AND ts <= submitted_at) AS login_at
    FROM job_runs r WHERE has_keytab IS NOT TRUE AND ended_at > submitted_at + INTERVAL 24 HOUR
)
SELECT run_id, principal, login_at, coalesce(login_at, submitted_at) + INTERVAL 7 DAY AS deadline,
    CASE WHEN ended_at >= deadline THEN 'outlived' WHEN finished_at IS NULL THEN 'at_risk'
        ELSE 'finished_in_time' END AS status
FROM runs
