-- Attribute the time spent waiting for locks to the runs that held them.
WITH locks AS (
    SELECT *, coalesce(released_at, TIMESTAMP '2026-03-22') AS ended_at,
        least(acquired_at, ended_at) AS waited_until
    FROM lock_requests
), blocks AS (
    SELECT h.run_id, w.run_id AS waiter, h.resource,
        epoch_us(least(h.ended_at, w.waited_until))
            - epoch_us(greatest(h.acquired_at, w.requested_at)) AS us
    FROM locks h JOIN locks w ON w.resource = h.resource AND w.run_id <> h.run_id
    WHERE h.acquired_at IS NOT NULL AND 'EXCLUSIVE' IN (h.lock_mode, w.lock_mode) AND us > 0
)
SELECT run_id, engine, principal, count(DISTINCT waiter) AS blocked_runs,
    count(DISTINCT resource) AS resources, sum(us) / 1e6 AS blocked_seconds
FROM blocks LEFT JOIN job_runs USING (run_id) GROUP BY ALL
