-- Line items per known customer over staged line items (DuckDB dialect).
-- Ids are exact stripped text; ids holding a tab are dropped.
WITH kept AS (
    SELECT * FROM staged_line_items
    WHERE NOT starts_with(coalesce(invoice_no, ''), 'InvoiceNo')
),
items AS (
    SELECT regexp_replace(coalesce(customer_id, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_id
    FROM kept
)
SELECT customer_id, count(*) AS purchase_count
FROM items
WHERE customer_id <> '' AND NOT contains(customer_id, chr(9))
GROUP BY customer_id
ORDER BY purchase_count DESC, customer_id
