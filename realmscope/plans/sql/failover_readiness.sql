-- Show who would be locked out or let in if the standby KDC had to take over now.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01'),
standby AS (SELECT * FROM principal_dump WHERE kdc = 'kdc02'), risks AS (
    SELECT principal,
        CASE WHEN p.disabled IS NOT FALSE THEN CASE WHEN NOT s.disabled THEN 'still_admitted' END
            WHEN s.kdc IS NULL THEN 'missing' WHEN s.disabled THEN 'disabled'
            WHEN s.kvno <> p.kvno THEN 'wrong_key' END AS risk
    FROM kdc p FULL JOIN standby s USING (principal)
), named AS (
    SELECT DISTINCT message_id, ts, unnest([principal, service]) AS name FROM auth_messages
    WHERE msg_type IN ('AS_REQ', 'TGS_REQ')
)
SELECT principal, risk, count(message_id) AS requests, max(ts) AS last_request_at
FROM risks LEFT JOIN named ON name = principal WHERE risk IS NOT NULL GROUP BY ALL
