-- Merge each principal's overlapping login tickets into continuous spans.
WITH tickets AS (
    SELECT DISTINCT message_id, principal, ts, ticket.expires_at FROM auth_messages
    WHERE msg_type = 'AS_REP' AND error_code IS NULL AND principal IS NOT NULL
        AND ticket.expires_at > ts
), starts AS (
    SELECT DISTINCT principal, ts AS span_start FROM tickets t
    WHERE NOT EXISTS (
        SELECT 1 FROM tickets e
            WHERE e.principal = t.principal AND e.ts < t.ts AND t.ts < e.expires_at)
)
SELECT t.principal, span_start, max(expires_at) AS span_end, count(*) AS tickets
FROM tickets t ASOF JOIN starts s ON s.principal = t.principal AND t.ts >= s.span_start
GROUP BY ALL
