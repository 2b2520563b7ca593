-- Staged line items with stripped fields and typed measures (DuckDB dialect).
-- qty and price follow Java double syntax, units a 32-bit integer of ASCII
-- digits; a value that fails is NULL and the row stays.
WITH kept AS (
    SELECT * FROM staged_line_items
    WHERE NOT starts_with(coalesce(invoice_no, ''), 'InvoiceNo')
),
items AS (
    SELECT
        regexp_replace(coalesce(invoice_no, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS invoice_no,
        regexp_replace(coalesce(stock_code, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stock_code,
        regexp_replace(coalesce(description, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped,
        regexp_replace(coalesce(quantity, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS quantity,
        regexp_replace(coalesce(invoice_date, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS invoice_date,
        regexp_replace(coalesce(unit_price, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS unit_price,
        regexp_replace(coalesce(customer_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_id,
        regexp_replace(coalesce(country, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
    FROM kept
)
SELECT
    invoice_no,
    stock_code,
    CASE WHEN length(stripped) >= 2 AND starts_with(stripped, '"') AND ends_with(stripped, '"')
         THEN substr(stripped, 2, length(stripped) - 2) ELSE stripped END AS description,
    quantity,
    invoice_date,
    unit_price,
    customer_id,
    country,
    CASE WHEN regexp_full_match(quantity, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
         THEN TRY_CAST(regexp_replace(quantity, '[fFdD]$', '') AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS units,
    CASE WHEN regexp_full_match(unit_price, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
         THEN TRY_CAST(regexp_replace(unit_price, '[fFdD]$', '') AS DOUBLE) END AS price
FROM items
