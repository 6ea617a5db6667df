-- Find long runs that spent time without any valid login ticket.
WITH runs AS (
    SELECT run_id, principal, submitted_at,
        coalesce(finished_at, TIMESTAMP '2026-03-22') AS ended_at
    FROM job_runs WHERE ended_at > submitted_at + INTERVAL 6 HOUR
), tickets AS (
    SELECT principal, ts, ticket.expires_at FROM auth_messages
    WHERE msg_type = 'AS_REP' AND error_code IS NULL AND ticket.expires_at > ts
), moments AS (
    SELECT *, submitted_at AS moment FROM runs
    UNION
    SELECT runs.*, expires_at FROM runs JOIN tickets USING (principal)
    WHERE expires_at > submitted_at AND expires_at < ended_at
), gaps AS (
    SELECT *, least(ended_at,
        (SELECT min(ts) FROM tickets t WHERE t.principal = m.principal AND ts > moment)) AS gap_end
    FROM moments m
    WHERE NOT EXISTS (
        SELECT 1 FROM tickets t
            WHERE t.principal = m.principal AND ts <= moment AND moment < expires_at)
)
SELECT run_id, principal, min(moment) AS first_uncovered_at,
    sum(epoch_us(gap_end) - epoch_us(moment))::BIGINT AS uncovered_us
FROM gaps GROUP BY run_id, principal
