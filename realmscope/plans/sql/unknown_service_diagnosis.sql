-- Explain requests for services that the KDC lacks, and suggest the name that was meant.
WITH known AS (
    SELECT principal AS name FROM principal_dump WHERE kdc = 'kdc01'
), asked AS (
    SELECT service, count(DISTINCT message_id) AS requests, count(DISTINCT host_id) AS hosts
    FROM auth_messages ANTI JOIN known ON name = service
    WHERE msg_type = 'TGS_REQ' AND service IS NOT NULL GROUP BY service
), parts AS (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        unnest(regexp_extract(name, '^([^/@]+)/([^/@]+)@([^@]+)$', ['role', 'host', 'realm']))
    FROM (SELECT name, true AS registered FROM known UNION ALL SELECT service, false FROM asked)
    WHERE name SIMILAR TO '[^/@]+/[^/@]+@[^@]+'
), fits AS (
    SELECT a.name AS service, k.name AS suggestion,
        CASE WHEN a.folded = k.folded THEN 1
            WHEN a.role = k.role AND a.realm = k.realm AND a.host = split(k.host, '.')[1] THEN 2
            WHEN a.role = k.role AND a.host = k.host THEN 3 END AS mistake
    FROM parts a JOIN parts k ON k.registered AND NOT a.registered
    WHERE mistake IS NOT NULL
)
SELECT service, requests, hosts,
    coalesce(['wrong_case', 'short_name', 'wrong_realm'][mistake], 'not_registered') AS reason,
    suggestion
FROM asked LEFT JOIN fits USING (service)
QUALIFY row_number() OVER (PARTITION BY service ORDER BY mistake, suggestion) = 1
