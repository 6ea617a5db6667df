-- Resolve the links between cases, and count the dangling and the incoming ones.
WITH RECURSIVE cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), links AS (
    SELECT case_path, unnest(regexp_extract_all(body, '\[[^\]]*\]\(([^)\s]*)\)', 1)) AS target
        FROM cases
), inside AS (
    SELECT case_path, split(target, '#')[1] AS path FROM links WHERE NOT contains(target, '://')
), walks(case_path, done, todo) AS (
    SELECT case_path, []::VARCHAR[],
        CASE WHEN path LIKE '/%' THEN [] ELSE split(case_path, '/')[:-2] END || split(path, '/')
    FROM inside WHERE path <> ''
    UNION ALL
    SELECT case_path,
        CASE WHEN todo[1] IN ('', '.') THEN done WHEN todo[1] = '..' THEN done[:-2]
            ELSE list_append(done, todo[1]) END,
        todo[2:]
    FROM walks WHERE len(todo) > 0 AND NOT (todo[1] = '..' AND len(done) = 0)
), live AS (
    SELECT case_path AS source, array_to_string(done, '/') AS target FROM walks
    WHERE len(todo) = 0 AND target IN (SELECT case_path FROM cases)
    UNION ALL
    SELECT case_path, case_path FROM inside WHERE path = ''
)
SELECT case_path, (SELECT count(*) FROM links l WHERE l.case_path = c.case_path) AS links,
    (SELECT count(*) FROM links l WHERE l.case_path = c.case_path AND contains(target, '://'))
        AS external_links,
    (SELECT count(*) FROM inside i WHERE i.case_path = c.case_path)
        - (SELECT count(*) FROM live WHERE source = c.case_path) AS dangling_links,
    (SELECT count(DISTINCT source) FROM live WHERE target = c.case_path AND source <> target)
        AS linked_from
FROM cases c
