-- Find processes whose memory outside the heap keeps growing although restarts reset it.
WITH scrapes AS (
    SELECT host_id, component, ts, max(reading) FILTER (metric = 'rss_mb') AS resident,
        resident - max(reading) FILTER (metric = 'heap_mb') AS mb,
        max(reading) FILTER (metric = 'up') = 0 AND resident IS NULL AS crashed
    FROM metric_samples WHERE isfinite(reading) GROUP BY host_id, component, ts
), counted AS (
    SELECT *,
        count(*) FILTER (crashed) OVER (PARTITION BY host_id, component ORDER BY ts) AS crashes
    FROM scrapes
), marked AS (
    SELECT *, (lag(crashes) OVER w = crashes AND lag(mb) OVER w - mb <= 200) IS NOT TRUE AS begins
    FROM counted WHERE mb IS NOT NULL WINDOW w AS (PARTITION BY host_id, component ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY host_id, component ORDER BY ts) AS life
    FROM marked
)
SELECT a.host_id, a.component, count(DISTINCT a.ts) AS points, max(a.life) AS lives,
    count(b.ts) AS pairs,
    median((b.mb - a.mb) / ((epoch_us(b.ts) - epoch_us(a.ts)) / 3.6e9)) AS growth_mb_per_hour,
    (pairs >= 20 AND growth_mb_per_hour > 5) IS TRUE AS leaking
FROM numbered a
LEFT JOIN numbered b ON b.host_id = a.host_id AND b.component = a.component AND b.life = a.life
    AND b.ts BETWEEN a.ts + INTERVAL 1 HOUR AND a.ts + INTERVAL 4 HOUR
GROUP BY a.host_id, a.component
