-- Find the few causes behind four fifths of all authentication failures.
WITH failures AS (
    SELECT m.*, upper(trim(error_code, ' ')) AS code, d.code IS NOT NULL AS known, d.subtree,
        d.cause, d.fix
    FROM (SELECT DISTINCT * FROM auth_messages WHERE error_code IS NOT NULL) m
    LEFT JOIN error_dictionary d ON d.code = upper(trim(error_code, ' '))
), causes AS (
    SELECT coalesce(cause, 'unknown') AS cause, count(*) AS failures FROM failures GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS position, failures / sum(failures) OVER () AS share,
    sum(failures) OVER ranked / sum(failures) OVER () AS running_share,
    sum(failures) OVER ranked - failures < 0.8 * sum(failures) OVER () AS vital
FROM causes WINDOW ranked AS (ORDER BY failures DESC, cause)
