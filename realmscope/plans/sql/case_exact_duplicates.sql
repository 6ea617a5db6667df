-- Find cases filed more than once with the same text, and choose the one to keep.
WITH cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), texts AS (
    SELECT *, trim(regexp_replace(
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n]+', ' ', 'g'), ' ') AS text
    FROM cases
)
SELECT case_path, arg_min(case_path, revision_id) OVER same AS keep_path,
    count(*) OVER same AS copies,
    case_path = keep_path AS is_kept
FROM texts WHERE text <> '' WINDOW same AS (PARTITION BY text) QUALIFY copies > 1
