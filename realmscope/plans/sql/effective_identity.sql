-- Follow proxy chains to the identity under which each run really acts.
WITH RECURSIVE kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'),
    walks(run_id, visited) AS (
    SELECT run_id, [coalesce(proxy_user, principal)] FROM job_runs
    UNION ALL
    SELECT run_id, list_append(visited, proxy_for)
    FROM walks JOIN kdc ON principal = visited[-1]
    WHERE NOT list_contains(visited, proxy_for)
)
SELECT run_id, visited[1] AS start_identity, visited[-1] AS effective_identity,
    (len(visited) - 1)::INT AS hops, proxy_for IS NOT NULL AS looped
FROM walks LEFT JOIN kdc ON principal = visited[-1]
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY run_id)
