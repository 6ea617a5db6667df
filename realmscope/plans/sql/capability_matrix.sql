-- Score every component on five kinds of documentation.
WITH cases AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY case_path ORDER BY changed_at DESC,
    revision_id DESC) = 1
        AND NOT deleted
), means AS (
    SELECT component, avg(review_score) FILTER (doc_kind = 'incident') AS incident,
        avg(review_score) FILTER (doc_kind = 'runbook') AS runbook,
        avg(review_score) FILTER (doc_kind = 'manual') AS manual,
        avg(review_score) FILTER (doc_kind = 'source_note') AS source_note,
        avg(review_score) FILTER (doc_kind = 'drill') AS drill
    FROM cases WHERE component IS NOT NULL GROUP BY component
)
SELECT *, len([m FOR m IN [incident, runbook, manual, source_note, drill] IF m >= 3])::INT
    AS dimensions_met,
    list_sum([greatest(0, 3 - coalesce(m, 0)) FOR m IN [incident, runbook, manual, source_note,
    drill]]) AS gap,
    dimensions_met = 5 AS expert
FROM means
