-- Route every failure from its symptoms to a root cause and a remedy.
WITH rules AS (
    SELECT *, list_count([server, msg_type, error_code])::INT AS specificity
    FROM triage_rules WHERE rule_kind = 'matrix'
)
SELECT message_id, upper(trim(m.error_code, ' ')) AS error_code,
    rule_id, specificity, problem_class, root_cause, remedy
FROM auth_messages m
LEFT JOIN rules r ON coalesce(r.server = m.server, true) AND coalesce(r.msg_type = m.msg_type, true)
    AND coalesce(r.error_code = upper(trim(m.error_code, ' ')), true)
WHERE m.error_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY specificity DESC, priority, rule_id) = 1
