-- Running totals per store after the whole stream has been read (DuckDB).
SELECT store_number, count(*) AS line_count,
    CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars,
    timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM invoice_lines
GROUP BY store_number
