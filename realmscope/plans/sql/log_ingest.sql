-- Parse collected log lines into a dated table, quarantining what cannot be read.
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
), kdc_lines AS (
    SELECT *, CASE WHEN time NOT LIKE '0000%'
        THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S') END AS logged_at
    FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z kdc\[\d+\]: (AS_REQ|TGS_REQ) (\d+\.\d+\.\d+\.\d+) (\S+) (\S+) for \S+$',
            ['time', 'request', 'client_ip', 'outcome', 'client']))
        FROM raw_logs)
    WHERE logged_at IS NOT NULL
), web_lines AS (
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
), parsed AS (
    SELECT line_id, 'service' AS layout, logged_at, level, message
    FROM service_lines WHERE logged_at IS NOT NULL
    UNION ALL BY NAME
    SELECT line_id, 'kdc' AS layout, logged_at, client_ip, client AS principal, outcome
        FROM kdc_lines
    UNION ALL BY NAME
    SELECT line_id, 'web' AS layout, logged_at, client_ip, nullif(login, '-') AS principal,
        status AS outcome
    FROM web_lines
)
SELECT DISTINCT line_id,
    CASE WHEN layout IS NOT NULL THEN 'parsed'
        WHEN regexp_full_match(coalesce(line_text, ''), '[ \t]*') THEN 'blank'
        WHEN regexp_full_match(line_text,
        '(?s)\tat .*|(Caused by: )?[\w.$]+(Exception|Error)(: .*)?')
            THEN 'continuation'
        ELSE 'quarantined' END AS status,
    layout, logged_at, level, message, client_ip, principal, outcome
FROM raw_logs LEFT JOIN parsed USING (line_id)
