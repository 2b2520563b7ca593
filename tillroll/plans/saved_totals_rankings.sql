-- Rankings of saved key<TAB>total lines, one per folder (DuckDB dialect).
-- A line is stripped, must split at tabs into exactly two parts and have an
-- integer total; each kept line is its own row.
WITH stripped AS (
    SELECT folder, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM saved_tally_lines
),
parts AS (
    SELECT folder, string_split(t, chr(9)) AS p
    FROM stripped
    WHERE t <> ''
),
fields AS (
    SELECT
        folder,
        regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
        regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS total_text
    FROM parts
    WHERE len(p) = 2
)
SELECT folder, key, TRY_CAST(total_text AS BIGINT) AS total
FROM fields
WHERE regexp_full_match(total_text, '[+-]?[0-9]+') AND TRY_CAST(total_text AS BIGINT) IS NOT NULL
ORDER BY folder, total DESC, key
