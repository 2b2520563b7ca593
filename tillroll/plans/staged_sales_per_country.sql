-- Net revenue per country over staged line items (DuckDB dialect).
-- Fields are stripped of U+0000..U+0020, NULL counts as ''; both numbers
-- must have Java double syntax (hexadecimal forms are not covered here).
WITH kept AS (
    SELECT * FROM staged_line_items
    WHERE NOT starts_with(coalesce(invoice_no, ''), 'InvoiceNo')
),
items AS (
    SELECT
        regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
        regexp_replace(coalesce(quantity, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS quantity,
        regexp_replace(coalesce(unit_price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS unit_price
    FROM kept
),
typed AS (
    SELECT
        country,
        CASE WHEN regexp_full_match(quantity, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(regexp_replace(quantity, '[fFdD]$', '') AS DOUBLE) END AS qty,
        CASE WHEN regexp_full_match(unit_price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
             THEN TRY_CAST(regexp_replace(unit_price, '[fFdD]$', '') AS DOUBLE) END AS price
    FROM items
)
SELECT country, sum(qty * price) AS revenue
FROM typed
WHERE country <> '' AND qty IS NOT NULL AND price IS NOT NULL
GROUP BY country
ORDER BY country
