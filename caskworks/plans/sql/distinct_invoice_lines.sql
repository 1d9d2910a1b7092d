-- First load time and copies per line id (DuckDB).
SELECT invoice_and_item_number, timezone('UTC', min(loaded_at)) AS first_loaded_at, count(*) AS copies
FROM invoice_lines
GROUP BY invoice_and_item_number
