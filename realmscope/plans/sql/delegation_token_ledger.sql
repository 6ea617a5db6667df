-- Rebuild each delegation token's life from the logs and count uses after its end.
WITH service_lines AS (
    SELECT *, CASE WHEN time NOT LIKE '0000%'
        THEN try_strptime(time, '%Y-%m-%d %H:%M:%S,%g') END AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) \[[^\]]*\] \S+: (.*)$',
            ['time', 'level', 'message']))
        FROM raw_logs)
    WHERE level <> ''
), events AS (
    SELECT line_id, logged_at, unnest(regexp_extract(
        message, '^delegation id=(\S+) action=(issue|renew|use|cancel) owner=(\S+)$',
        ['token_id', 'action', 'owner']))
    FROM service_lines WHERE logged_at IS NOT NULL
), tokens AS (
    SELECT token_id, first(owner ORDER BY logged_at, line_id) AS owner,
        min(logged_at) FILTER (action = 'issue') AS issued_at,
        min(logged_at) FILTER (action = 'cancel') AS cancelled_at,
        least(cancelled_at, issued_at + INTERVAL 7 DAY) AS ends_at,
        count(*) FILTER (action = 'renew') AS renewals, count(*) FILTER (action = 'use') AS uses
    FROM events WHERE action <> '' GROUP BY token_id
)
SELECT *, (SELECT count(*) FROM events e
    WHERE e.token_id = t.token_id AND action = 'use' AND logged_at >= ends_at) AS uses_after_end
FROM tokens t
