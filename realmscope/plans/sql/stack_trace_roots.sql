-- Find the root exception of every stack trace in the logs.
WITH lines AS (
    SELECT DISTINCT *,
        nullif(regexp_extract(line_text,
            '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ([A-Z]+) \[[^\]]*\] \S+: .*$', 1), '')
                AS level,
        nullif(regexp_extract(line_text,
            '(?s)^(?:Caused by: )?([\w.$]+(?:Exception|Error))(?:: .*)?$', 1), '') AS thrown
    FROM raw_logs
), owned AS (
    SELECT *, last_value(CASE WHEN level IS NOT NULL THEN line_id END IGNORE NULLS)
        OVER (PARTITION BY host_id, file_path ORDER BY line_no, line_id) AS opener
    FROM lines
)
SELECT opener AS line_id, max(level) AS level, count(*) AS line_count,
    count(*) FILTER (starts_with(line_text, chr(9) || 'at ')) AS frames,
    any_value(thrown ORDER BY line_no, owned.line_id) AS top_exception,
    any_value(thrown ORDER BY line_no DESC, owned.line_id DESC) AS root_exception
FROM owned WHERE opener IS NOT NULL
GROUP BY opener HAVING frames > 0 OR count(thrown) > 0
