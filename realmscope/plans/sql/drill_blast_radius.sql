-- Show whom the loss of each component would hit, and how directly.
WITH RECURSIVE accesses AS (
    SELECT DISTINCT principal, service, server FROM auth_messages
    WHERE msg_type = 'AP_REP' AND error_code IS NULL AND principal IS NOT NULL
        AND service IS NOT NULL
), hit(component, principal, hops) USING KEY (component, principal) AS (
    SELECT DISTINCT server, service, 0 FROM accesses
    UNION ALL
    SELECT h.component, a.principal, min(h.hops) + 1
    FROM hit h JOIN accesses a ON a.service = h.principal
    ANTI JOIN recurring.hit seen ON seen.component = h.component AND seen.principal = a.principal
    GROUP BY h.component, a.principal
)
SELECT component, h.principal, hops, coalesce(tenant, 'unassigned') AS tenant
FROM hit h LEFT JOIN principal_dump d ON d.principal = h.principal AND kdc = 'kdc01'
