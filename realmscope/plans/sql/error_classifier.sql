-- Classify warning and error lines by ordered patterns and attach each code's cause and fix.
WITH problems AS (
    SELECT * FROM (
        SELECT DISTINCT *, unnest(regexp_extract(
            line_text,
            '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} ([A-Z]+) \[[^\]]*\] \S+: (.*)$',
            ['level', 'message']))
        FROM raw_logs)
    WHERE level IN ('WARN', 'ERROR', 'FATAL')
), hits AS (
    SELECT line_id, rule_id, problem_class,
        row_number() OVER (PARTITION BY line_id ORDER BY priority, rule_id) AS place,
        count(*) OVER (PARTITION BY line_id) AS rules_matched
    FROM problems JOIN triage_rules ON rule_kind = 'pattern' AND regexp_matches(message, regex)
)
SELECT p.line_id, rule_id, coalesce(problem_class, 'unclassified') AS problem_class,
    coalesce(rules_matched, 0) AS rules_matched,
    nullif(regexp_extract(message, 'KRB-[0-9]+'), '') AS error_code,
    code IS NOT NULL AS code_known, cause, fix
FROM problems p
LEFT JOIN hits h ON h.line_id = p.line_id AND place = 1
LEFT JOIN error_dictionary ON code = nullif(regexp_extract(message, 'KRB-[0-9]+'), '')
