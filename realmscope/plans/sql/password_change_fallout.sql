-- Show how many logins failed after each password change, and how many hosts recovered.
WITH changes AS (
    SELECT DISTINCT change_id, principal, ts FROM kadmin_log WHERE succeeded AND command = 'cpw'
), replies AS (
    SELECT DISTINCT * FROM auth_messages WHERE msg_type = 'AS_REP'
), near AS (
    SELECT change_id, c.principal, host_id, f.ts >= c.ts AS later, count(*) AS n,
        max(f.ts) AS last_at
    FROM changes c JOIN replies f ON f.principal = c.principal AND error_code IS NOT NULL
        AND f.ts >= c.ts - INTERVAL 24 HOUR AND f.ts < c.ts + INTERVAL 24 HOUR
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (principal), EXISTS (
        SELECT 1 FROM replies ok WHERE ok.principal = near.principal AND ok.host_id = near.host_id
            AND ok.error_code IS NULL AND ok.ts > last_at) AS recovered
    FROM near
)
SELECT change_id, principal, ts AS changed_at,
    coalesce(sum(n) FILTER (NOT later), 0)::BIGINT AS failures_before,
    coalesce(sum(n) FILTER (later), 0)::BIGINT AS failures_after,
    count(host_id) FILTER (later) AS hosts_hit,
    count(host_id) FILTER (later AND recovered) AS hosts_recovered
FROM changes LEFT JOIN judged USING (change_id) GROUP BY ALL
