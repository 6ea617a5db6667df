-- Explain cross-realm failures by the trust routes that exist or are missing.
WITH RECURSIVE trusts AS (
    SELECT * FROM (
        SELECT unnest(regexp_extract(principal, '^krbtgt/([^@]+)@([^@]+)$', ['dst', 'src']))
        FROM principal_dump WHERE kdc = 'kdc01' AND NOT disabled)
    WHERE src <> dst
), routes(src, dst, hops, via) USING KEY (src, dst) AS (
    SELECT src, dst, 1, dst FROM trusts
    UNION ALL
    SELECT r.src, t.dst, min(r.hops) + 1, min(r.via)
    FROM routes r JOIN trusts t ON t.src = r.dst
    ANTI JOIN recurring.routes seen ON seen.src = r.src AND seen.dst = t.dst
    GROUP BY r.src, t.dst
), traffic AS (
    SELECT split(principal, '@')[-1] AS client_realm, split(service, '@')[-1] AS service_realm,
        count(*) AS replies, count(error_code) AS failures
    FROM (SELECT DISTINCT * FROM auth_messages)
    WHERE msg_type = 'TGS_REP' AND principal LIKE '%@%' AND service LIKE '%@%'
        AND client_realm <> service_realm
    GROUP BY ALL
)
SELECT traffic.*, there.hops,
    CASE WHEN there.hops = 1 THEN 'direct' WHEN there.hops > 1 THEN 'transitive'
        WHEN back.hops > 0 THEN 'wrong_direction' ELSE 'no_trust' END AS diagnosis
FROM traffic
LEFT JOIN routes there ON there.src = client_realm AND there.dst = service_realm
LEFT JOIN routes back ON back.src = service_realm AND back.dst = client_realm
