-- Daily sales per store (DuckDB).
SELECT store_number, sale_date, count(*) AS line_count, CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars,
    CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold, CAST(round(sum(TRY_CAST(volume_sold_liters AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_liters
FROM invoice_lines
GROUP BY store_number, sale_date
