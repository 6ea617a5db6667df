-- Charge runs to tenants, with each tenant's share of every engine.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'), charged AS (
    SELECT coalesce(tenant, 'unassigned') AS tenant, engine, count(*) AS runs,
        count(proxy_user) AS proxied_runs,
        count(DISTINCT coalesce(proxy_user, r.principal)) AS users,
        sum(coalesce(cpu_ms, 0))::BIGINT AS cpu_ms,
        sum(coalesce(input_bytes, 0))::BIGINT AS input_bytes
    FROM job_runs r LEFT JOIN kdc k ON k.principal = coalesce(proxy_user, r.principal)
    GROUP BY ALL
)
SELECT *, cpu_ms / nullif(sum(cpu_ms) OVER (PARTITION BY engine), 0) AS cpu_share FROM charged
