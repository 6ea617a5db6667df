-- Every saved revision, with all earlier revisions of other cases that it copies.
WITH revisions AS (
    SELECT DISTINCT revision_id, case_path, (received_at, revision_id) AS arrival,
        regexp_extract_all(coalesce(body, ''), '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]') AS tokens
    FROM case_revisions WHERE NOT deleted
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY revision_id) AS size
    FROM (
        SELECT DISTINCT revision_id, case_path, arrival,
            unnest([lower(array_to_string(tokens[i:i + 4], ' '))
                FOR i IN range(1, len(tokens) - 3)]) AS shingle
        FROM revisions)
), copies AS (
    SELECT a.revision_id, b.revision_id AS other, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM shingles a
    JOIN shingles b ON a.shingle = b.shingle AND a.case_path <> b.case_path
        AND b.arrival < a.arrival
    GROUP BY a.revision_id, b.revision_id, a.size, b.size HAVING jaccard >= 0.7
)
SELECT revision_id, case_path, len(tokens) < 5 AS too_short,
    coalesce(list((other, jaccard)) FILTER (other IS NOT NULL), []) AS matches
FROM revisions LEFT JOIN copies USING (revision_id) GROUP BY ALL
