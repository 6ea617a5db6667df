-- Tell normal browser negotiation from clients that are stuck on status 401.
WITH web_lines AS (
    SELECT *, try_strptime(time, '%d/%b/%Y:%H:%M:%S')
        - to_minutes(TRY_CAST(sign || hours AS INT) * 60 + TRY_CAST(sign || minutes AS INT))
            AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '^(\d+\.\d+\.\d+\.\d+) - (\S+) \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d) ([+-])(\d\d)(\d\d)\] "[A-Z]+ (\S+) [^"]*" (\d{3}) \S+$',
            ['client_ip', 'login', 'time', 'sign', 'hours', 'minutes', 'page', 'status']))
        FROM raw_logs)
    WHERE logged_at IS NOT NULL AND hours < '24' AND minutes < '60' AND time NOT LIKE '%/0000:%'
), judged AS (
    SELECT *, status = '401' AND NOT EXISTS (
        SELECT 1 FROM web_lines ok
        WHERE ok.host_id = c.host_id AND ok.client_ip = c.client_ip AND ok.page = c.page
            AND ok.status < '400'
            AND ok.logged_at BETWEEN c.logged_at AND c.logged_at + INTERVAL 10 SECOND) AS stuck
    FROM web_lines c
)
SELECT host_id, client_ip, count(*) AS requests, count(*) FILTER (status = '401') AS challenges,
    count(*) FILTER (stuck) AS unresolved, max(logged_at) FILTER (stuck) AS last_unresolved_at
FROM judged GROUP BY host_id, client_ip HAVING challenges > 0
