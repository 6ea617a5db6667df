-- Count failures, principals and hosts at every level of the root-cause tree.
WITH failures AS (
    SELECT m.*, upper(trim(error_code, ' ')) AS code, d.code IS NOT NULL AS known, d.subtree,
        d.cause, d.fix
    FROM (SELECT DISTINCT * FROM auth_messages WHERE error_code IS NOT NULL) m
    LEFT JOIN error_dictionary d ON d.code = upper(trim(error_code, ' '))
)
SELECT depth::INT AS depth,
    CASE WHEN depth >= 1 THEN coalesce(subtree, 'unknown') END AS subtree,
    CASE WHEN depth >= 2 THEN coalesce(cause, 'unknown') END AS cause,
    CASE WHEN depth >= 3 THEN code END AS code,
    count(*) AS failures, count(DISTINCT principal) AS principals, count(DISTINCT host_id) AS hosts
FROM failures, range(4) depths(depth) GROUP BY ALL
