-- Count each realm's principals by cipher generation.
WITH generations(strength, generation, pattern) AS (
    VALUES (1, 'DES', '^des-'), (2, '3DES', '^des3'), (3, 'RC4', '^(rc4|arcfour)'),
    (4, 'AES', '^aes')
), held AS (
    SELECT CASE WHEN principal LIKE '%@%' THEN split(principal, '@')[-1] END AS realm, generation,
        strength IS NOT DISTINCT FROM max(strength) OVER (PARTITION BY principal) AS strongest
    FROM principal_dump
    LEFT JOIN generations ON len([e FOR e IN enctypes IF regexp_matches(lower(e), pattern)]) > 0
    WHERE kdc = 'kdc01' AND NOT disabled
)
SELECT realm, coalesce(generation, 'NONE') AS generation, count(*) AS principals,
    count(*) FILTER (strongest) AS strongest_for, coalesce(generation <> 'AES', false) AS obsolete
FROM held GROUP BY ALL
