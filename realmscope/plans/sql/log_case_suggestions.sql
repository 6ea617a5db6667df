-- Score every kind of error in the logs against every case, and keep the five best.
WITH errors AS (
    SELECT array_to_string(
            [w FOR w IN split(message, ' ') IF w <> '' AND NOT regexp_matches(w, '[0-9/@]')], ' ')
        AS error_text, count(DISTINCT line_id) AS lines
    FROM (
        SELECT line_id, unnest(regexp_extract(
            line_text,
            '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ([A-Z]+) \[[^\]]*\] \S+: (.*)$',
            ['level', 'message']))
        FROM raw_logs)
    WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL
), cases AS (
    SELECT * FROM case_revisions
    QUALIFY NOT deleted AND row_number() OVER (
        PARTITION BY case_path ORDER BY changed_at DESC, revision_id DESC) = 1
), terms AS (
    SELECT case_path,
        lower(unnest(regexp_extract_all(body, '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]'))) AS token
    FROM cases
), asked AS (
    SELECT error_text,
        lower(unnest(regexp_extract_all(error_text, '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]'))) AS token
    FROM errors
), rarity AS (
    SELECT token,
        ln(((SELECT count(DISTINCT case_path) FROM terms) + 1)
            / (count(DISTINCT case_path) + 1)) + 1 AS idf
    FROM terms GROUP BY token
), documents AS (
    SELECT case_path, token,
        sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY case_path)) AS weight
    FROM terms JOIN rarity USING (token) GROUP BY case_path, token
), queries AS (
    SELECT error_text, token,
        sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY error_text)) AS weight
    FROM asked JOIN rarity USING (token) GROUP BY error_text, token
), scores AS (
    SELECT error_text, case_path, sum(q.weight * d.weight) AS score
    FROM queries q JOIN documents d USING (token) GROUP BY ALL
)
SELECT error_text,
    row_number() OVER (PARTITION BY error_text ORDER BY round(score, 6) DESC, case_path)::INT
        AS position,
    lines, case_path, score
FROM scores JOIN errors USING (error_text) QUALIFY position <= 5
