-- Bring the standby's copy in line with the primary, and verify the outcome.
WITH entries AS (
    SELECT *, (kvno, enctypes, tenant, proxy_for, max_life_hours, disabled, modified_at) AS content
    FROM principal_dump
)
SELECT principal,
    CASE WHEN s.kdc IS NULL THEN 'insert' WHEN p.kdc IS NULL THEN 'delete'
        WHEN p.content IS DISTINCT FROM s.content THEN 'update' ELSE 'unchanged' END AS action,
    s.kvno AS kvno_before, p.kvno AS kvno_after, p.modified_at AS modified_after
FROM (SELECT * FROM entries WHERE kdc = 'kdc01') p
FULL JOIN (SELECT * FROM entries WHERE kdc = 'kdc02') s USING (principal)
