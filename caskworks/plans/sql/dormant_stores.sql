-- Active stores idle for more than 90 days (DuckDB).
WITH last AS (SELECT store_number, max(sale_date) AS last_sale_date FROM invoice_lines GROUP BY store_number)
SELECT s.store_number, l.last_sale_date,
    CAST((SELECT max(sale_date) FROM invoice_lines) - l.last_sale_date AS INTEGER) AS days_idle
FROM store_directory s LEFT JOIN last l ON l.store_number = s.store_number
WHERE s.store_status = 'A'
    AND (l.last_sale_date IS NULL OR (SELECT max(sale_date) FROM invoice_lines) - l.last_sale_date > 90)
