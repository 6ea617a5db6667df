-- Find the runs caught in deadlocks and group those that block one another.
WITH RECURSIVE waits AS (
    SELECT DISTINCT w.run_id AS waiter, h.run_id AS holder
    FROM lock_requests w JOIN lock_requests h ON w.resource = h.resource AND w.run_id <> h.run_id
    WHERE w.released_at IS NULL AND h.released_at IS NULL
        AND w.acquired_at IS NULL AND h.acquired_at IS NOT NULL
        AND 'EXCLUSIVE' IN (w.lock_mode, h.lock_mode)
), reach(waiter, holder, hops) USING KEY (waiter, holder) AS (
    SELECT waiter, holder, 1 FROM waits
    UNION ALL
    SELECT DISTINCT r.waiter, w.holder, r.hops + 1
    FROM reach r JOIN waits w ON w.waiter = r.holder
    ANTI JOIN recurring.reach seen ON seen.waiter = r.waiter AND seen.holder = w.holder
)
SELECT there.waiter AS run_id, min(there.hops) FILTER (there.holder = there.waiter) AS cycle_length,
    min(there.holder) AS deadlock_id, count(*) AS deadlock_size
FROM reach there JOIN reach back ON back.waiter = there.holder AND back.holder = there.waiter
GROUP BY there.waiter
