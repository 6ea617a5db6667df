-- Find login requests made with a key version that had already been replaced.
WITH RECURSIVE changes AS (
    SELECT DISTINCT * FROM kadmin_log
    WHERE succeeded AND command IN ('addprinc', 'ktadd', 'cpw', 'delprinc')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY principal ORDER BY ts, change_id) AS n FROM changes
), versions AS (
    SELECT *, CASE WHEN command = 'addprinc' THEN 1 END AS kvno FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.*, CASE c.command WHEN 'addprinc' THEN 1 WHEN 'delprinc' THEN NULL ELSE v.kvno + 1 END
    FROM versions v JOIN numbered c ON c.principal = v.principal AND c.n = v.n + 1
)
SELECT message_id, m.principal, m.kvno AS used_kvno, last(v.kvno ORDER BY n) AS current_kvno,
    last(v.ts ORDER BY n) FILTER (v.kvno - 1 = m.kvno) AS replaced_at,
    last(command ORDER BY n) FILTER (v.kvno - 1 = m.kvno) AS replaced_by
FROM auth_messages m JOIN versions v ON v.principal = m.principal AND v.ts <= m.ts
WHERE msg_type = 'AS_REQ' AND m.kvno >= 1
GROUP BY message_id, m.principal, m.kvno HAVING used_kvno < current_kvno
