-- Tell whether a process that ran out of memory survived, exited or hung.
WITH service_lines AS (
    SELECT *, CASE WHEN time NOT LIKE '0000%'
        THEN try_strptime(time, '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) \[[^\]]*\] \S+: (.*)$',
            ['time', 'level', 'message']))
        FROM raw_logs)
    WHERE level <> ''
), scrapes AS (
    SELECT host_id, component, ts, bool_or(metric = 'up' AND reading = 0) AS down,
        bool_or(metric = 'up' AND reading = 1) AS up,
        bool_or(metric = 'rss_mb' AND isfinite(reading)) AS resident
    FROM metric_samples GROUP BY ALL
)
SELECT line_id, l.host_id, l.component, logged_at, count(*) FILTER (down) AS down_probes,
    count(*) FILTER (down AND resident) AS alive_probes,
    CASE WHEN alive_probes > 0 THEN 'hung' WHEN down_probes > 0 THEN 'exited' WHEN bool_or(up)
        THEN 'survived'
        ELSE 'unobserved' END AS verdict
FROM service_lines l
LEFT JOIN scrapes s ON s.host_id = l.host_id AND s.component = l.component
    AND ts > logged_at AND ts <= logged_at + INTERVAL 30 MINUTE
WHERE logged_at IS NOT NULL AND contains(message, 'OutOfMemoryError')
GROUP BY line_id, l.host_id, l.component, logged_at
