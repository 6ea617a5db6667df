-- Measure per realm how far the standby's database is behind the primary's.
WITH entries AS (
    SELECT CASE WHEN p.principal LIKE '%@%' THEN split_part(p.principal, '@', -1) END AS realm,
        p.modified_at, s.modified_at AS copied_at,
        coalesce(s.modified_at < p.modified_at, true) AS behind
    FROM principal_dump p
    LEFT JOIN principal_dump s ON s.principal = p.principal AND s.kdc = 'kdc02'
    WHERE p.kdc = 'kdc01'
)
SELECT realm, count(*) AS principals, count(*) FILTER (behind) AS pending,
    min(modified_at) FILTER (behind) AS oldest_pending_at, max(copied_at) AS newest_copied_at,
    greatest(date_sub('second', oldest_pending_at, TIMESTAMP '2026-03-22'), 0) AS lag_seconds
FROM entries GROUP BY realm
