-- Sales per store under its directory name (DuckDB).
WITH per_store AS (
    SELECT store_number, count(*) AS line_count, CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars
    FROM invoice_lines GROUP BY store_number
)
SELECT p.store_number, s.store_name, s.city, s.county, p.line_count, p.total_sale_dollars
FROM per_store p LEFT JOIN store_directory s ON s.store_number = p.store_number
