-- Find runs whose result size disagrees with other runs of the same statement and data.
WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY sql_text, input_snapshot, result_rows) AS votes
    FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND sql_text IS NOT NULL AND input_snapshot IS NOT NULL
        AND result_rows IS NOT NULL
)
SELECT run_id, engine, input_snapshot, result_rows,
    first_value(result_rows) OVER (same ORDER BY votes DESC, submitted_at, run_id) AS usual_rows,
    count(*) OVER same AS group_runs, max(votes) OVER same AS agreeing_runs
FROM runs WINDOW same AS (PARTITION BY sql_text, input_snapshot)
QUALIFY result_rows <> usual_rows
