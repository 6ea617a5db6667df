-- Track each server's failure rate in one-hour windows that slide by a quarter.
WITH trail AS (SELECT DISTINCT * FROM auth_messages)
SELECT server, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(15 * shift) AS window_start,
    count(*) AS replies, count(error_code) AS failures, count(error_code)
        / count(*) AS failure_rate,
    count(DISTINCT principal) FILTER (error_code IS NOT NULL) AS failing_principals
FROM trail, range(4) shifts(shift)
WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP')
GROUP BY ALL
