-- Rank the fifty most frequent problems, and the five most frequent of each subtree.
WITH failures AS (
    SELECT m.*, upper(trim(error_code, ' ')) AS code, d.code IS NOT NULL AS known, d.subtree,
        d.cause, d.fix
    FROM (SELECT DISTINCT * FROM auth_messages WHERE error_code IS NOT NULL) m
    LEFT JOIN error_dictionary d ON d.code = upper(trim(error_code, ' '))
), problems AS (
    SELECT server, code, coalesce(subtree, 'unknown') AS subtree, count(*) AS failures,
        count(DISTINCT host_id) AS hosts
    FROM failures GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY failures DESC, server, code) AS overall_rank,
    row_number() OVER (PARTITION BY subtree ORDER BY failures DESC, server, code) AS subtree_rank
FROM problems QUALIFY overall_rank <= 50 OR subtree_rank <= 5
