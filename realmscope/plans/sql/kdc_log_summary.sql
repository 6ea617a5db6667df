-- Summarise the KDC's text log per day and client address.
WITH kdc_lines AS (
    SELECT *, CASE WHEN time NOT LIKE '0000%'
        THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S') END AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z kdc\[\d+\]: (AS_REQ|TGS_REQ) (\d+\.\d+\.\d+\.\d+) (\S+) (\S+) for \S+$',
            ['time', 'request', 'client_ip', 'outcome', 'client']))
        FROM raw_logs)
    WHERE logged_at IS NOT NULL
), counted AS (
    SELECT *, logged_at::DATE AS day,
        count(*) OVER (PARTITION BY logged_at::DATE, client_ip, outcome) AS n
    FROM kdc_lines
)
SELECT day, client_ip, count(*) AS requests, count(*) FILTER (request = 'AS_REQ') AS logins,
    count(*) FILTER (outcome <> 'ISSUE') AS refused, count(DISTINCT client) AS clients,
    first(outcome ORDER BY n DESC, outcome) FILTER (outcome <> 'ISSUE') AS top_refusal
FROM counted GROUP BY day, client_ip
