-- The invoice line table as stored (DuckDB).
SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM invoice_lines
