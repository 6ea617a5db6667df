-- Walk every authentication attempt down the decision tree.
WITH flows AS (
    SELECT flow_id, coalesce(bool_or(
        CASE WHEN principal LIKE '%@%' THEN split(principal, '@')[-1] END
        <> CASE WHEN service LIKE '%@%' THEN split(service, '@')[-1] END), false) AS cross_realm
    FROM auth_messages WHERE flow_id IS NOT NULL GROUP BY flow_id
), broken AS (
    SELECT flow_id, level,
        last(error_code ORDER BY ts, message_id) FILTER (msg_type = name || '_REP') AS code
    FROM auth_messages
    JOIN (VALUES (1, 'AS'), (2, 'TGS'), (3, 'AP')) exchanges(level, name)
        ON msg_type IN (name || '_REQ', name || '_REP')
    GROUP BY flow_id, level
    HAVING count(*) FILTER (msg_type = name || '_REP' AND error_code IS NULL) = 0
    QUALIFY level = min(level) OVER (PARTITION BY flow_id)
)
SELECT flow_id, cross_realm,
    CASE WHEN level = 1 THEN 'kinit' WHEN level = 2 AND NOT cross_realm THEN 'kvno'
        WHEN level = 3 AND NOT cross_realm THEN 'access' WHEN level > 1 THEN 'cross_realm'
        ELSE 'pass' END AS verdict,
    code AS error_code
FROM flows LEFT JOIN broken USING (flow_id)
