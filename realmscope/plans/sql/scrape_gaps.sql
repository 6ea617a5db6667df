-- Find the stretches in which a monitored process sent no data at all.
WITH seen AS (
    SELECT DISTINCT host_id, component, time_bucket(INTERVAL 15 MINUTE, ts) AS slot
        FROM metric_samples
), expected AS (
    SELECT host_id, component,
        unnest(generate_series(min(slot), (SELECT max(slot) FROM seen), INTERVAL 15 MINUTE)) AS slot
    FROM seen GROUP BY host_id, component
), silent AS (
    SELECT *, slot - to_minutes(15 * row_number()
        OVER (PARTITION BY host_id, component ORDER BY slot)) AS run
    FROM (SELECT * FROM expected EXCEPT SELECT * FROM seen)
)
SELECT host_id, component, min(slot) AS gap_start, max(slot) + INTERVAL 15 MINUTE AS gap_end,
    count(*) AS slots, max(slot) = (SELECT max(slot) FROM seen) AS ongoing
FROM silent GROUP BY host_id, component, run
