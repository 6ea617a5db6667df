-- Decide for every service ticket request whether the login behind it was still valid.
SELECT q.message_id, g.message_id AS grant_id, g.ticket.expires_at AS expires_at,
    epoch_us(q.ts) - epoch_us(g.ts) AS age_us,
    CASE WHEN g.message_id IS NULL THEN 'never' WHEN q.ts < g.ticket.expires_at THEN 'valid'
        ELSE 'expired' END AS status
FROM (SELECT * FROM auth_messages WHERE msg_type = 'TGS_REQ') q
LEFT JOIN (
    SELECT * FROM auth_messages
        WHERE msg_type = 'AS_REP' AND error_code IS NULL AND ticket.expires_at IS NOT NULL
) g ON g.principal = q.principal AND g.host_id = q.host_id AND g.ts <= q.ts
QUALIFY row_number() OVER (PARTITION BY q.message_id ORDER BY g.ts DESC, g.message_id DESC) = 1
