-- Turn the administration log into key versions with their validity ranges.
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
SELECT change_id, principal, command, kvno, ts AS valid_from,
    lead(ts) OVER (PARTITION BY principal ORDER BY n) AS valid_to
FROM versions QUALIFY command <> 'delprinc'
