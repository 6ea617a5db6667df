-- List which realms can reach which, with the shortest route's length and first step.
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
)
SELECT src AS from_realm, dst AS to_realm, hops, via AS next_realm FROM routes
