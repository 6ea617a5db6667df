-- Flag processes whose memory outside the heap grows steadily.
WITH points AS (
    SELECT host_id, component, (epoch_us(ts) - epoch_us(TIMESTAMP '2026-03-21')) / 3.6e9 AS x,
        max(reading) FILTER (metric = 'rss_mb') - max(reading) FILTER (metric = 'heap_mb') AS y
    FROM metric_samples WHERE isfinite(reading) GROUP BY host_id, component, ts
)
SELECT host_id, component, count(*) AS points,
    CASE WHEN count(*) >= 3 THEN covar_pop(x, y) / var_pop(x) END AS slope_mb_per_hour,
    CASE WHEN count(*) >= 3 AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r2,
    (slope_mb_per_hour > 5 AND r2 > 0.8) IS TRUE AS leaking
FROM points WHERE y IS NOT NULL GROUP BY host_id, component
