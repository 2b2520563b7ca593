-- Gross units per description over staged line items (DuckDB dialect).
-- Groups on the exact unquoted description, then cleans labels without
-- regrouping: a tab after the stripped start drops the group, and the
-- label is the stripped description.
WITH kept AS (
    SELECT * FROM staged_line_items
    WHERE NOT starts_with(coalesce(invoice_no, ''), 'InvoiceNo')
),
items AS (
    SELECT
        regexp_replace(coalesce(description, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped,
        regexp_replace(coalesce(quantity, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS quantity
    FROM kept
),
typed AS (
    SELECT
        CASE WHEN length(stripped) >= 2 AND starts_with(stripped, '"') AND ends_with(stripped, '"')
             THEN substr(stripped, 2, length(stripped) - 2) ELSE stripped END AS description,
        CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS units
    FROM items
),
grouped AS (
    SELECT description, CAST(sum(units) AS BIGINT) AS total_quantity
    FROM typed
    WHERE description <> '' AND units > 0
    GROUP BY description
)
SELECT regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description, total_quantity
FROM grouped
WHERE NOT contains(regexp_replace(description, '^[\x00-\x20]+', ''), chr(9))
  AND regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
ORDER BY total_quantity DESC, description
