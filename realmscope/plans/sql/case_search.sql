-- Give each root cause in the dictionary its five most relevant cases.
WITH cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), terms AS (
    SELECT case_path, lower(unnest(regexp_extract_all(body, '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]')))
        AS token
    FROM cases
), asked AS (
    SELECT cause, lower(unnest(regexp_extract_all(cause, '[A-Za-z0-9]+|[\x{4E00}-\x{9FFF}]')))
        AS token
    FROM (SELECT DISTINCT cause FROM error_dictionary)
), rarity AS (
    SELECT token,
        ln(((SELECT count(DISTINCT case_path) FROM terms) + 1)
            / (count(DISTINCT case_path) + 1)) + 1 AS idf
    FROM terms GROUP BY token
), documents AS (
    SELECT case_path, token, sum(idf)
        / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY case_path)) AS weight
    FROM terms JOIN rarity USING (token) GROUP BY case_path, token
), queries AS (
    SELECT cause, token, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY cause)) AS weight
    FROM asked JOIN rarity USING (token) GROUP BY cause, token
), scores AS (
    SELECT cause, case_path, sum(q.weight * d.weight) AS score
    FROM queries q JOIN documents d USING (token) GROUP BY ALL
)
SELECT cause, row_number() OVER (PARTITION BY cause ORDER BY round(score, 6) DESC, case_path)::INT
    AS position,
    case_path, score
FROM scores QUALIFY position <= 5
