-- List the lines that leak credentials or mail addresses, without showing either.
WITH lines AS (
    SELECT DISTINCT *, regexp_replace(line_text, '(?i)(password|secret|token) *[=:] *[!-~]+',
        '[SECRET]', 'g') AS halfway
    FROM raw_logs
)
SELECT line_id, host_id, file_path,
    len(regexp_extract_all(line_text, '(?i)(password|secret|token) *[=:] *[!-~]+')) AS secrets,
    len(regexp_extract_all(halfway, '[A-Za-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+')) AS emails,
    regexp_replace(halfway, '[A-Za-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+', '[EMAIL]', 'g')
        AS masked_text
FROM lines WHERE secrets + emails > 0
