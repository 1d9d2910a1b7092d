-- First arrival of every line id after the whole stream has been read (DuckDB).
SELECT invoice_and_item_number, timezone('UTC', min(loaded_at)) AS first_loaded_at
FROM invoice_lines
GROUP BY invoice_and_item_number
