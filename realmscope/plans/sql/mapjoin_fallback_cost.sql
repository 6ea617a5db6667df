-- Measure how much slower a statement runs when its map join falls back to a common join.
WITH notices AS (
    SELECT DISTINCT line_text FROM raw_logs WHERE contains(line_text, 'map join fell back')
), runs AS (
    SELECT *, (epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6 AS s, EXISTS (
        SELECT 1 FROM notices
        WHERE ends_with(line_text, 'map join fell back to common join tag=' || run_tag))
            AS fell_back
    FROM job_runs WHERE run_state = 'SUCCEEDED' AND sql_text IS NOT NULL
        AND finished_at > submitted_at
)
SELECT min(run_id) AS first_run_id, engine, count(*) FILTER (fell_back) AS fallback_runs,
    count(*) FILTER (NOT fell_back) AS normal_runs, avg(s) FILTER (fell_back) AS fallback_mean_s,
    avg(s) FILTER (NOT fell_back) AS normal_mean_s, fallback_mean_s / normal_mean_s AS slowdown
FROM runs GROUP BY engine, sql_text HAVING fallback_runs > 0
