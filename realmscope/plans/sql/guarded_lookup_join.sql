-- Enrich the trail from the principal database, broadcasting it only while it is small.
WITH kdc AS (SELECT * FROM principal_dump WHERE kdc = 'kdc01')
SELECT message_id, m.principal, k.principal IS NOT NULL AS registered, tenant, disabled
FROM auth_messages m LEFT JOIN kdc k ON k.principal = m.principal
