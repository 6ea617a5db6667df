-- The buckets in which the two KDC databases differ, found by comparing rows and not digests.
WITH entries AS (
    SELECT * EXCLUDE (kdc), count(*) FILTER (kdc = 'kdc01') AS on_primary,
        count(*) FILTER (kdc = 'kdc02') AS on_standby
    FROM principal_dump GROUP BY ALL
)
SELECT left(md5(principal), 3) AS bucket, sum(on_primary) AS primary_rows,
    sum(on_standby) AS standby_rows
FROM entries GROUP BY bucket HAVING bool_or(on_primary <> on_standby)
