-- List every run that must be repeated because a doubtful query result fed into it.
WITH RECURSIVE suspects AS (
    SELECT run_id FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND sql_text IS NOT NULL AND input_snapshot IS NOT NULL
        AND result_rows IS NOT NULL
    QUALIFY 2 * count(*) OVER (PARTITION BY sql_text, input_snapshot, result_rows)
        <= count(*) OVER (PARTITION BY sql_text, input_snapshot)
), writes AS (
    SELECT * FROM lock_requests WHERE lock_mode = 'EXCLUSIVE' AND acquired_at < released_at
), lineage AS (
    SELECT r.run_id AS reader, w.run_id AS writer
    FROM lock_requests r JOIN writes w ON w.resource = r.resource AND w.released_at <= r.acquired_at
    QUALIFY row_number() OVER (
        PARTITION BY r.lock_id ORDER BY w.released_at DESC, w.lock_id DESC) = 1
), reruns(run_id, hops, origin_run_id) USING KEY (run_id) AS (
    SELECT run_id, 0, run_id FROM suspects
    UNION ALL
    SELECT reader, min(r.hops) + 1, min(r.origin_run_id)
    FROM reruns r JOIN lineage ON writer = r.run_id
    ANTI JOIN recurring.reruns seen ON seen.run_id = reader
    GROUP BY reader
)
SELECT r.*,
    (SELECT count(DISTINCT resource) FROM writes w WHERE w.run_id = r.run_id) AS tables_written,
    principal
FROM reruns r LEFT JOIN job_runs USING (run_id)
