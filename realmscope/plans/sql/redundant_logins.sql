-- Find clients that log in again before their previous ticket has passed half of its life.
WITH logins AS (
    SELECT DISTINCT message_id, principal, host_id, epoch_us(ts) AS issued,
        epoch_us(ticket.expires_at) AS expires
    FROM auth_messages
    WHERE msg_type = 'AS_REP' AND error_code IS NULL
        AND principal IS NOT NULL AND host_id IS NOT NULL
), judged AS (
    SELECT *, 2 * issued < lag(issued + expires) OVER client AS too_soon
    FROM logins WINDOW client AS (PARTITION BY principal, host_id ORDER BY issued, message_id)
)
SELECT principal, host_id, count(*) AS logins, count(*) FILTER (too_soon) AS redundant,
    redundant / count(*) AS redundant_share
FROM judged GROUP BY principal, host_id HAVING redundant > 0
