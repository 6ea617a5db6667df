-- Summarise the monitoring readings by hour, each sample by its last received usable reading.
WITH samples AS (
    SELECT host_id, component, metric, ts,
        first(reading ORDER BY received_at DESC, reading) FILTER (isfinite(reading)) AS value,
        count(DISTINCT reading) FILTER (isfinite(reading)) > 1 AS conflict
    FROM metric_samples GROUP BY ALL
)
SELECT host_id, component, metric, date_trunc('hour', ts) AS hour_start, count(value) AS samples,
    count(*) - count(value) AS invalid_samples, count(*) FILTER (conflict) AS conflicts,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    arg_max(value, ts) AS latest_value
FROM samples GROUP BY ALL
