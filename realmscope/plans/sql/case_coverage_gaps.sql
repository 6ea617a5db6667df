-- Set each problem class's share of the failures against its share of the written cases.
WITH library AS (
    SELECT * FROM case_revisions
    WINDOW newest_first AS (PARTITION BY case_path ORDER BY changed_at DESC, revision_id DESC)
    QUALIFY row_number() OVER newest_first = 1 AND NOT deleted
), mentions AS (
    SELECT subtree AS problem_class, NULL AS message_id, false AS is_case, NULL AS doc_kind
    FROM error_dictionary
    UNION ALL
    SELECT coalesce(subtree, 'unknown'), message_id, false, NULL
    FROM auth_messages LEFT JOIN error_dictionary ON code = upper(trim(error_code, ' '))
    WHERE error_code IS NOT NULL
    UNION ALL
    SELECT problem_class, NULL, true, doc_kind FROM library WHERE problem_class IS NOT NULL
), classes AS (
    SELECT problem_class, count(DISTINCT message_id) AS failures,
        count(*) FILTER (is_case) AS cases, count(*) FILTER (doc_kind = 'runbook') AS runbooks
    FROM mentions GROUP BY problem_class
)
SELECT *, failures / nullif(sum(failures) OVER (), 0) AS failure_share,
    cases / nullif(sum(cases) OVER (), 0) AS case_share,
    failure_share - coalesce(case_share, 0) AS shortfall
FROM classes
