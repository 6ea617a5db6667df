-- List the times a client was refused again and again, why, and how long until it got in.
WITH trail AS (SELECT DISTINCT * FROM auth_messages), logins AS (
    SELECT *, first_value(CASE WHEN error_code IS NULL THEN (ts, message_id) END IGNORE NULLS)
        OVER (
        PARTITION BY principal, host_id ORDER BY ts, message_id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery
    FROM trail WHERE msg_type = 'AS_REP' AND principal IS NOT NULL AND host_id IS NOT NULL
)
SELECT first(message_id ORDER BY ts, message_id) AS first_message_id, principal, host_id,
    min(ts) AS started_at, count(*) AS failures,
    first(coalesce(cause, 'unknown') ORDER BY ts, message_id) AS cause, recovery[1] AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM logins LEFT JOIN error_dictionary ON code = upper(trim(error_code, ' '))
WHERE error_code IS NOT NULL
GROUP BY principal, host_id, recovery HAVING failures >= 3
