-- Find principals that run jobs on behalf of disabled, unknown or foreign users.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01')
SELECT r.principal, count(*) AS proxied_runs, count(DISTINCT proxy_user) AS users,
    count(*) FILTER (disabled) AS runs_for_disabled,
    count(*) FILTER (k.principal IS NULL) AS runs_for_unknown,
    count(*) FILTER (r.principal LIKE '%@%' AND proxy_user LIKE '%@%'
        AND split(r.principal, '@')[-1] <> split(proxy_user, '@')[-1]) AS runs_across_realms,
    max(submitted_at) FILTER (disabled IS NOT FALSE) AS last_suspect_at
FROM job_runs r LEFT JOIN kdc k ON k.principal = proxy_user
WHERE r.principal IS NOT NULL AND proxy_user IS NOT NULL
GROUP BY r.principal
