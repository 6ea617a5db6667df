-- Narrow each kind of failure to the servers and host settings under which it is most common.
WITH facts AS (
    SELECT CASE WHEN error_code IS NOT NULL THEN coalesce(subtree, 'unknown') END AS subtree,
        server, realm, java_version, jce_policy, rdns,
        abs(clock_offset_ms::HUGEINT) > 300000 AS skewed
    FROM (SELECT DISTINCT * FROM auth_messages WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP'))
    LEFT JOIN host_facts USING (host_id)
    LEFT JOIN error_dictionary ON code = upper(trim(error_code, ' '))
), every_set AS (
    SELECT *, grouping(server, realm, java_version, jce_policy, rdns, skewed) AS free,
        count(*) AS failures
    FROM facts GROUP BY subtree, CUBE (server, realm, java_version, jce_policy, rdns, skewed)
), measured AS (
    SELECT *, (SELECT count(*) FROM facts) AS all_replies,
        sum(failures) OVER (
            PARTITION BY server, realm, java_version, jce_policy, rdns, skewed)::BIGINT AS replies,
        max(failures) OVER (PARTITION BY subtree) AS all_failures
    FROM every_set
    WHERE bit_count(free) = list_sum([server IS NULL, realm IS NULL, java_version IS NULL,
        jce_policy IS NULL, rdns IS NULL, skewed IS NULL]::INT[])
), standing AS (
    SELECT * FROM measured
    WHERE subtree IS NOT NULL AND failures >= 5 AND 20 * failures >= all_failures
        AND failures * all_replies >= 3 * replies * all_failures
)
SELECT subtree, server, realm, java_version, jce_policy, rdns, skewed, replies, failures,
    failures / replies / (all_failures / all_replies) AS lift
FROM standing s
WHERE NOT EXISTS (
    SELECT 1 FROM standing w
    WHERE w.subtree = s.subtree AND w.free <> s.free AND w.free & s.free = s.free
        AND (w.server = s.server AND w.realm = s.realm AND w.java_version = s.java_version
            AND w.jce_policy = s.jce_policy AND w.rdns = s.rdns AND w.skewed = s.skewed
        ) IS NOT FALSE)
