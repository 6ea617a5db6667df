-- Report when one KDC or both gave no answer, and who was hit.
WITH scoped AS (
    SELECT DISTINCT *, unnest([server, 'both']) AS scope FROM auth_messages
        WHERE server IN ('kdc01', 'kdc02')
)
SELECT q.scope, min(q.ts) AS started_at, r.ts AS recovered_at, count(*) AS requests,
    count(DISTINCT q.principal) AS principals, count(DISTINCT q.host_id) AS hosts
FROM (SELECT * FROM scoped WHERE msg_type IN ('AS_REQ', 'TGS_REQ')) q
ASOF LEFT JOIN (SELECT * FROM scoped WHERE msg_type IN ('AS_REP', 'TGS_REP')) r
    ON r.scope = q.scope AND q.ts <= r.ts
GROUP BY q.scope, r.ts
HAVING count(*) >= 5 AND max(q.ts) > min(q.ts) + INTERVAL 5 MINUTE
