-- Give each case's last change and number of changes, to find stale and churning ones.
SELECT case_path, count(DISTINCT revision_id) AS revisions, min(changed_at) AS created_at,
    max(changed_at) AS last_changed_at,
    last(revision_id ORDER BY changed_at, revision_id) AS last_revision_id,
    last(deleted ORDER BY changed_at, revision_id) AS deleted
FROM case_revisions GROUP BY case_path
