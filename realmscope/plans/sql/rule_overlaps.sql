-- List the pairs of rules that claim the same lines, and whether they agree on the class.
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
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS shared_lines,
    count(*) / (SELECT count(DISTINCT line_id) FROM hits h
        WHERE h.rule_id IN (a.rule_id, b.rule_id)) AS overlap,
    bool_and(a.problem_class = b.problem_class) AS same_class
FROM hits a JOIN hits b ON a.line_id = b.line_id AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id
