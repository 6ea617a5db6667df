-- Compare each server's traffic during a failover drill with a normal period.
WITH periods AS (
    SELECT server, ts::DATE AS day,
        count(*) FILTER (msg_type IN ('AS_REQ', 'TGS_REQ', 'AP_REQ')) AS requests,
        count(*) FILTER (msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP')) AS replies,
        count(error_code) FILTER (msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP')) AS failures,
        count(DISTINCT principal)
            FILTER (msg_type IN ('AS_REP', 'TGS_REP', 'AP_REP') AND error_code IS NULL)
                AS principals_served
    FROM (SELECT DISTINCT * FROM auth_messages)
    WHERE ts::DATE IN (DATE '2026-03-10', DATE '2026-03-11') AND hour(ts) BETWEEN 8 AND 15
    GROUP BY ALL
)
SELECT server, measure,
    coalesce(max(n) FILTER (day = DATE '2026-03-10'), 0) AS baseline,
    coalesce(max(n) FILTER (day = DATE '2026-03-11'), 0) AS drill,
    drill - baseline AS difference, difference / nullif(baseline, 0) AS relative_change
FROM periods UNPIVOT (n FOR measure IN (requests, replies, failures, principals_served))
GROUP BY server, measure
