-- Profile issued login tickets by realm and flags.
WITH tickets AS (
    SELECT DISTINCT message_id, CASE WHEN principal LIKE '%@%'
        THEN split(principal, '@')[-1] END AS realm,
        array_to_string([f FOR f IN ['F', 'R', 'I', 'A'] IF list_contains(ticket.flags, f)], '')
            AS flags,
        (epoch_us(ticket.expires_at) - epoch_us(ts)) / 3.6e9 AS life,
        (epoch_us(ticket.renew_till) - epoch_us(ts)) / 3.6e9 AS renewable
    FROM auth_messages WHERE msg_type = 'AS_REP' AND error_code IS NULL AND ticket.expires_at > ts
)
SELECT realm, coalesce(flags, '') AS flags, count(*) AS tickets, avg(life) AS mean_life_hours,
    max(life) AS max_life_hours, max(renewable) AS max_renew_hours
FROM tickets GROUP BY ALL
