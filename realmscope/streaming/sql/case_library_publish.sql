-- Merge saved revisions into the published library, with secrets masked.
WITH cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), histories AS (
    SELECT case_path, count(DISTINCT revision_id) AS revisions, min(changed_at) AS first_changed_at
    FROM case_revisions GROUP BY case_path
)
SELECT case_path, revision_id, changed_at, problem_class, revisions, first_changed_at,
    regexp_replace(regexp_replace(body, '(?i)(password|secret|token) *[=:] *[!-~]+', '[SECRET]',
    'g'),
        '[A-Za-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+', '[EMAIL]', 'g') AS body
FROM cases JOIN histories USING (case_path)
