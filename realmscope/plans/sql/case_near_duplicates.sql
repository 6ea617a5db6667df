-- Find pairs of cases that are lightly edited copies of each other.
WITH cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), tokenised AS (
    SELECT case_path, regexp_extract_all(body, '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]') AS tokens
        FROM cases
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY case_path) AS size
    FROM (
        SELECT DISTINCT case_path,
            unnest([lower(array_to_string(tokens[i:i + 4], ' ')) FOR i IN range(1, len(tokens)
                - 3)]) AS shingle
        FROM tokenised)
)
SELECT a.case_path AS path_a, b.case_path AS path_b, count(*)
    / (a.size + b.size - count(*)) AS jaccard
FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.case_path < b.case_path
GROUP BY a.case_path, b.case_path, a.size, b.size HAVING jaccard >= 0.7
