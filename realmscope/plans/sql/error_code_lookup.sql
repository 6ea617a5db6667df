-- List every error code in the trail with its reach, cause and fix, flagging unknown ones.
WITH failures AS (
    SELECT m.*, upper(trim(error_code, ' ')) AS code, d.code IS NOT NULL AS known, d.subtree,
        d.cause, d.fix
    FROM (SELECT DISTINCT * FROM auth_messages WHERE error_code IS NOT NULL) m
    LEFT JOIN error_dictionary d ON d.code = upper(trim(error_code, ' '))
)
SELECT code, count(*) AS failures, count(DISTINCT principal) AS principals,
    min(ts) AS first_seen, max(ts) AS last_seen, known, subtree, cause, fix
FROM failures GROUP BY ALL
