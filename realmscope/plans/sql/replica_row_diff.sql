-- List the principals on which primary and standby disagree, naming the columns.
WITH entries AS (
    SELECT *, (list_sort(list_distinct(enctypes)), list_count(enctypes) < len(enctypes)) AS ciphers
    FROM principal_dump
), compared AS (
    SELECT principal, p.kvno - s.kvno AS kvno_lag,
        CASE WHEN s.kdc IS NULL THEN 'missing' WHEN p.kdc IS NULL THEN 'extra'
            ELSE 'changed' END AS status,
        concat_ws(',',
            CASE WHEN p.kvno IS DISTINCT FROM s.kvno THEN 'kvno' END,
            CASE WHEN p.ciphers IS DISTINCT FROM s.ciphers THEN 'enctypes' END,
            CASE WHEN p.tenant IS DISTINCT FROM s.tenant THEN 'tenant' END,
            CASE WHEN p.proxy_for IS DISTINCT FROM s.proxy_for THEN 'proxy_for' END,
            CASE WHEN p.max_life_hours IS DISTINCT FROM s.max_life_hours THEN 'max_life_hours' END,
            CASE WHEN p.disabled IS DISTINCT FROM s.disabled THEN 'disabled' END,
            CASE WHEN p.modified_at IS DISTINCT FROM s.modified_at THEN 'modified_at' END)
                AS differing
    FROM (SELECT * FROM entries WHERE kdc = 'kdc01') p
    FULL JOIN (SELECT * FROM entries WHERE kdc = 'kdc02') s USING (principal)
)
SELECT principal, status, CASE WHEN status = 'changed' THEN differing END AS changed_columns,
    kvno_lag
FROM compared WHERE differing <> ''
