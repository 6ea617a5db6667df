-- Find login tickets that a KDC should not have issued, per principal, server and fault.
WITH changes AS (
    SELECT * FROM kadmin_log WHERE succeeded AND command IN ('addprinc', 'ktadd', 'cpw', 'delprinc')
), judged AS (
    SELECT DISTINCT message_id, m.principal, server, ts,
        CASE
            WHEN ticket.expires_at <= ts THEN 'born_expired'
            WHEN coalesce((
                SELECT arg_max(command, (c.ts, change_id)) = 'delprinc' FROM changes c
                WHERE c.principal = m.principal AND c.ts <= m.ts
            ), true) AND coalesce((
                SELECT arg_min(command, (c.ts, change_id)) = 'addprinc' FROM changes c
                WHERE c.principal = m.principal AND c.ts >= m.ts
            ), d.principal IS NULL) THEN 'unregistered'
            WHEN ts < modified_at THEN NULL
            WHEN disabled THEN 'disabled'
            WHEN ticket.expires_at > ts + to_hours(max_life_hours) THEN 'too_long'
        END AS violation
    FROM auth_messages m
    LEFT JOIN principal_dump d ON d.principal = m.principal AND d.kdc = 'kdc01'
    WHERE msg_type = 'AS_REP' AND error_code IS NULL AND m.principal IS NOT NULL
)
SELECT principal, server, violation, count(*) AS tickets, min(ts) AS first_at, max(ts) AS last_at
FROM judged WHERE violation IS NOT NULL GROUP BY ALL
