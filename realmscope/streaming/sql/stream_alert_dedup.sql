-- Turn each burst of equal failures in the live trail into one alert.
WITH RECURSIVE trail AS (SELECT DISTINCT * FROM auth_messages
    WHERE received_at <= ts + INTERVAL 1 HOUR), failures AS (
    SELECT message_id, principal, upper(trim(error_code, ' ')) AS code, ts,
        row_number() OVER (PARTITION BY principal, code ORDER BY ts, message_id) AS n
    FROM trail WHERE error_code IS NOT NULL AND principal IS NOT NULL
), walked(principal, code, n, message_id, raised_at) AS (
    SELECT principal, code, n, message_id, ts FROM failures WHERE n = 1
    UNION ALL
    SELECT f.principal, f.code, f.n,
        CASE WHEN ts >= raised_at + INTERVAL 10 MINUTE THEN f.message_id ELSE w.message_id END,
        CASE WHEN ts >= raised_at + INTERVAL 10 MINUTE THEN ts ELSE raised_at END
    FROM walked w JOIN failures f ON f.principal = w.principal AND f.code = w.code AND f.n = w.n + 1
)
SELECT message_id, principal, code, raised_at, count(*) - 1 AS suppressed FROM walked GROUP BY ALL
