-- Raise an alert when a process's heartbeat is overdue, and close it when it answers again.
WITH heartbeats AS (
    SELECT DISTINCT host_id, component, ts FROM metric_samples
    WHERE metric = 'up' AND reading = 1 AND received_at <= ts + INTERVAL 1 HOUR
)
SELECT host_id, component, ts AS last_seen_at, ts + INTERVAL 20 MINUTE AS due_at,
    lead(ts) OVER (PARTITION BY host_id, component ORDER BY ts) AS resumed_at
FROM heartbeats QUALIFY due_at < max(ts) OVER () AND (resumed_at <= due_at) IS NOT TRUE
