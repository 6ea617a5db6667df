-- Publish a daily authentication health score and grade for every realm.
WITH trail AS (SELECT DISTINCT * FROM auth_messages), rates AS (
    SELECT split(principal, '@')[-1] AS realm, ts::DATE AS day,
        avg((error_code IS NULL)::INT) FILTER (msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP'))
            AS success_rate,
        avg((abs(epoch_us(client_ts) - epoch_us(ts)) <= 300000000)::INT) AS clock_rate,
        avg((enctype ILIKE 'aes%')::INT) AS aes_rate
    FROM trail WHERE principal LIKE '%@%' GROUP BY ALL
)
SELECT *,
    100 * list_sum([50 * success_rate, 30 * clock_rate, 20 * aes_rate])
        / list_sum([50 + 0 * success_rate, 30 + 0 * clock_rate, 20 + 0 * aes_rate]) AS score,
    CASE WHEN round(score, 6) >= 90 THEN 'A' WHEN round(score, 6) >= 75 THEN 'B'
        WHEN round(score, 6) >= 60 THEN 'C' WHEN score IS NOT NULL THEN 'D' END AS grade
FROM rates
