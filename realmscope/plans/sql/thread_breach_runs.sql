-- Find processes whose thread count stayed over the limit for three readings or more.
WITH breaches AS (
    SELECT host_id, component, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, max(reading) AS peak
    FROM metric_samples WHERE metric = 'threads' AND isfinite(reading) GROUP BY ALL
        HAVING peak > 500
), runs AS (
    SELECT *, slot - to_minutes(15 * row_number()
        OVER (PARTITION BY host_id, component ORDER BY slot)) AS run
    FROM breaches
)
SELECT host_id, component, min(slot) AS started_at, max(slot) + INTERVAL 15 MINUTE AS ended_at,
    count(*) AS slots, max(peak) AS peak
FROM runs GROUP BY host_id, component, run HAVING slots >= 3
