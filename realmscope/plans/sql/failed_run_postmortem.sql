-- Gather host errors, refusals, key changes and lock waits for every failed run.
WITH service_lines AS (
    SELECT *, CASE WHEN time NOT LIKE '0000%'
        THEN try_strptime(time, '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) \[[^\]]*\] \S+: (.*)$',
            ['time', 'level', 'message']))
        FROM raw_logs)
    WHERE level <> ''
), runs AS (
    SELECT *, submitted_at - INTERVAL 1 HOUR AS since FROM job_runs
    WHERE run_state = 'FAILED' AND finished_at >= submitted_at
), refusals AS (
    SELECT run_id, count(DISTINCT message_id) AS n,
        first(error_code ORDER BY ts, message_id) AS code
    FROM runs JOIN auth_messages USING (principal)
    WHERE error_code IS NOT NULL AND ts BETWEEN since AND finished_at GROUP BY run_id
)
SELECT run_id,
    (SELECT count(*) FROM service_lines l
        WHERE l.host_id = r.host_id AND level IN ('ERROR', 'FATAL')
        AND logged_at BETWEEN since AND finished_at) AS error_lines,
    coalesce(n, 0) AS auth_failures, code AS first_error_code,
    (SELECT count(DISTINCT change_id) FROM kadmin_log k
        WHERE k.principal = r.principal AND succeeded
        AND command IN ('ktadd', 'cpw', 'delprinc') AND ts BETWEEN since AND finished_at)
            AS key_changes,
    (SELECT count(*) FROM lock_requests l WHERE l.run_id = r.run_id
        AND (acquired_at IS NULL OR acquired_at > requested_at)) AS lock_waits
FROM runs r LEFT JOIN refusals USING (run_id)
