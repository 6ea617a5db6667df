-- The arrivals after which a feed was silent for over twenty minutes, or for good.
WITH arrivals AS (
    SELECT 'auth_messages' AS feed, received_at FROM auth_messages
    UNION SELECT 'raw_logs', received_at FROM raw_logs
    UNION SELECT 'metric_samples', received_at FROM metric_samples
)
SELECT feed, received_at AS last_seen_at, received_at + INTERVAL 20 MINUTE AS due_at,
    lead(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS resumed_at
FROM arrivals QUALIFY resumed_at IS NULL OR resumed_at > due_at
