-- Test the saying that most odd errors come down to the clock.
WITH failures AS (
    SELECT m.*, upper(trim(error_code, ' ')) AS code, d.code IS NOT NULL AS known, d.subtree,
        d.cause, d.fix
    FROM (SELECT DISTINCT * FROM auth_messages WHERE error_code IS NOT NULL) m
    LEFT JOIN error_dictionary d ON d.code = upper(trim(error_code, ' '))
), judged AS (
    SELECT coalesce(subtree, 'unknown') AS subtree,
        (SELECT max(abs(epoch_us(m.client_ts) - epoch_us(m.ts))) FROM auth_messages m
            WHERE m.flow_id = f.flow_id) AS worst_us
    FROM failures f
)
SELECT subtree, count(*) AS failures, count(worst_us) AS measured,
    count(*) FILTER (worst_us > 300000000) AS skewed, skewed / nullif(measured, 0) AS skewed_share,
    measured > 0 AND skewed >= 0.8 * measured AS mostly_clock
FROM judged GROUP BY subtree
