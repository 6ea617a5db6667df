-- Take out each trust in turn, and see what becomes of the routes that carry traffic.
WITH RECURSIVE trusts AS (
    SELECT * FROM (
        SELECT principal AS name,
            unnest(regexp_extract(principal, '^krbtgt/([^@]+)@([^@]+)$', ['dst', 'src']))
        FROM principal_dump WHERE kdc = 'kdc01' AND NOT disabled)
    WHERE src <> dst
), tickets AS (
    SELECT DISTINCT message_id, principal, split(principal, '@')[-1] AS src,
        split(service, '@')[-1] AS dst
    FROM auth_messages
    WHERE msg_type = 'TGS_REP' AND error_code IS NULL AND contains(principal, '@')
        AND contains(service, '@') AND src <> dst
), routes(lost, src, dst, hops) USING KEY (lost, src, dst) AS (
    SELECT DISTINCT name, src, src, 0 FROM tickets, (SELECT name FROM trusts UNION SELECT 'none')
    UNION ALL
    SELECT r.lost, r.src, t.dst, min(r.hops) + 1
    FROM routes r JOIN trusts t ON t.src = r.dst AND t.name <> r.lost
    ANTI JOIN recurring.routes seen ON (seen.lost, seen.src, seen.dst) = (r.lost, r.src, t.dst)
    GROUP BY r.lost, r.src, t.dst
), outcomes AS (
    SELECT t.name, (k.src, k.dst) AS pair, k.principal, later.hops IS NULL AS cut,
        later.hops > now.hops AS detoured
    FROM tickets k JOIN routes now ON (now.lost, now.src, now.dst) = ('none', k.src, k.dst)
    CROSS JOIN trusts t
    LEFT JOIN routes later ON (later.lost, later.src, later.dst) = (t.name, k.src, k.dst)
)
SELECT src AS from_realm, dst AS to_realm, count(DISTINCT pair) FILTER (cut) AS pairs_cut,
    count(DISTINCT pair) FILTER (detoured) AS pairs_detoured,
    count(*) FILTER (cut) AS tickets_cut, count(DISTINCT principal) FILTER (cut) AS principals_cut
FROM trusts LEFT JOIN outcomes USING (name) GROUP BY src, dst
