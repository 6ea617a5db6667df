-- Predict the size and skew of joining the trail to the keytab scans by principal.
WITH counts AS (
    SELECT coalesce(l.principal, r.principal) AS principal, coalesce(l.n, 0) AS left_rows,
        coalesce(r.n, 0) AS right_rows,
        CASE WHEN l.principal = r.principal THEN l.n * r.n ELSE 0 END AS joined_rows
    FROM (SELECT principal, count(*) AS n FROM auth_messages GROUP BY ALL) l
    FULL JOIN (SELECT principal, count(*) AS n FROM keytab_scans GROUP BY ALL) r
        ON l.principal IS NOT DISTINCT FROM r.principal
)
SELECT *,
    CASE WHEN principal IS NULL THEN 'null_key' WHEN joined_rows > 0 THEN 'both'
        WHEN left_rows > 0 THEN 'left_only' ELSE 'right_only' END AS side,
    joined_rows / nullif(sum(joined_rows) OVER (), 0) AS output_share,
    100 * joined_rows > sum(joined_rows) OVER () AS hot
FROM counts
