-- Count the lines each rule matches, matches alone and wins, and those that none matches.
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
SELECT rule_id, count(line_id) AS matched, count(*) FILTER (rules_matched = 1) AS sole,
    count(*) FILTER (place = 1) AS won
FROM triage_rules LEFT JOIN hits USING (rule_id)
WHERE rule_kind = 'pattern'
GROUP BY rule_id
UNION ALL
SELECT NULL, count(*), count(*), count(*) FROM problems ANTI JOIN hits USING (line_id)
