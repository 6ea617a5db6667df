-- Rebuild each principal's key version from the administration log and keep it current.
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
SELECT principal,
    CASE last(command ORDER BY n) FILTER (command IN ('addprinc', 'delprinc'))
        WHEN 'addprinc' THEN 'active' WHEN 'delprinc' THEN 'deleted' ELSE 'unknown' END AS status,
    last(kvno ORDER BY n) AS kvno, count(*) AS changes, last(command ORDER BY n) AS last_command,
    max(ts) AS last_changed_at
FROM versions GROUP BY principal
