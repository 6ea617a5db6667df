-- List the runs that have gone on for too long, with the likely reason.
WITH waits AS (
    SELECT DISTINCT w.run_id AS waiter, h.run_id AS holder
    FROM lock_requests w JOIN lock_requests h ON w.resource = h.resource AND w.run_id <> h.run_id
    WHERE w.released_at IS NULL AND h.released_at IS NULL
        AND w.acquired_at IS NULL AND h.acquired_at IS NOT NULL
        AND 'EXCLUSIVE' IN (w.lock_mode, h.lock_mode)
), hung AS (
    SELECT *, (epoch_us(TIMESTAMP '2026-03-22') - epoch_us(submitted_at)) // 1000000 AS age_seconds,
        (SELECT min(holder) FROM waits WHERE waiter = run_id) AS blocker_run_id,
        (SELECT count(*) FROM waits WHERE holder = run_id) AS runs_blocked,
        (SELECT last(error_code ORDER BY ts, message_id) FROM auth_messages m
            WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP')
                AND m.principal = r.principal AND m.host_id = r.host_id) AS last_code
    FROM job_runs r WHERE finished_at IS NULL
        AND submitted_at + INTERVAL 1 HOUR < TIMESTAMP '2026-03-22'
)
SELECT run_id, age_seconds,
    CASE WHEN blocker_run_id IS NOT NULL THEN 'lock_wait'
        WHEN age_seconds >= 7 * 86400 AND has_keytab IS NOT TRUE THEN 'login_lapsed'
        WHEN last_code IS NOT NULL THEN 'auth_refused' ELSE 'unexplained' END AS reason,
    blocker_run_id, runs_blocked
FROM hung
