-- List each process's outages, and each component's mean time to recover.
WITH probes AS (
    SELECT host_id, component, ts, min(reading) AS up FROM metric_samples
    WHERE metric = 'up' AND reading IN (0, 1) GROUP BY ALL
), outages AS (
    SELECT d.host_id, d.component, min(d.ts) AS started_at, count(*) AS down_probes,
        u.ts AS recovered_at,
        (epoch_us(u.ts) - epoch_us(min(d.ts))) / 1e6 AS duration_s
    FROM (SELECT * FROM probes WHERE up = 0) d
    ASOF LEFT JOIN (SELECT * FROM probes WHERE up = 1) u
        ON u.host_id = d.host_id AND u.component = d.component AND d.ts < u.ts
    GROUP BY d.host_id, d.component, u.ts
)
SELECT *, avg(duration_s) OVER (PARTITION BY component) AS component_mttr_s FROM outages
