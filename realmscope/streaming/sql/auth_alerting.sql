-- Keep a table of alerts for servers that go on refusing requests for hours.
WITH trail AS (SELECT DISTINCT * FROM auth_messages), breaches AS (
    SELECT server, date_trunc('hour', ts) AS slot, count(*) AS replies,
        count(error_code) AS failures
    FROM trail WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP') GROUP BY ALL
        HAVING 4 * failures >= replies
), runs AS (
    SELECT *, slot - to_hours(row_number() OVER (PARTITION BY server ORDER BY slot)) AS run
        FROM breaches
)
SELECT server, min(slot) AS started_at, max(slot) + INTERVAL 1 HOUR AS ended_at,
    sum(replies)::BIGINT AS replies,
    sum(failures)::BIGINT AS failures, max(failures / replies) AS peak_rate
FROM runs GROUP BY server, run HAVING count(*) >= 3
