-- Find each resource's peak number of simultaneous lock requests and of waiters.
WITH locks AS (
    SELECT *, coalesce(released_at, TIMESTAMP '2026-03-22') AS ended_at,
        least(acquired_at, ended_at) AS waited_until
    FROM lock_requests
), levels AS (
    SELECT a.resource, a.requested_at, count(*) AS present,
        count(*) FILTER (a.requested_at < b.waited_until) AS waiting
    FROM locks a JOIN locks b
        ON b.resource = a.resource AND b.requested_at <= a.requested_at
            AND a.requested_at < b.ended_at
    WHERE a.requested_at < a.ended_at
    GROUP BY a.lock_id, a.resource, a.requested_at
)
SELECT resource, count(*) AS requests, max(present) AS peak_present,
    first(requested_at ORDER BY present DESC, requested_at) AS peak_at, max(waiting) AS peak_waiting
FROM levels GROUP BY resource
