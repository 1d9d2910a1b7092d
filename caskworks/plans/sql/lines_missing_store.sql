-- Stores on lines without a directory entry (DuckDB).
SELECT store_number, count(*) AS line_count, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM store_directory s WHERE s.store_number = l.store_number)
GROUP BY store_number
