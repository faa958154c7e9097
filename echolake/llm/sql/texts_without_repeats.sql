WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT
        doc_id,
        number AS first_line,
        lead(number, 2) OVER in_text AS last_line,
        [line, lead(line) OVER in_text, lead(line, 2) OVER in_text] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS removed
    FROM later
),
rebuilt AS (
    SELECT
        doc_id,
        string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL) AS remaining,
        count(*) AS n_lines,
        count(removed) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT
    doc_id,
    CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text,
    n_lines,
    n_removed_lines
FROM documents JOIN rebuilt USING (doc_id)
