-- Activity span per store (DuckDB).
SELECT store_number, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
    count(DISTINCT sale_date) AS active_days, count(*) AS line_count
FROM invoice_lines
GROUP BY store_number
