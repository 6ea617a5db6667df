-- The principals that each server served per day, to hold the estimated counts against.
SELECT server, ts::DATE AS day, list(DISTINCT principal) AS principals
FROM auth_messages
WHERE msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP') AND error_code IS NULL AND principal IS NOT NULL
GROUP BY ALL
