-- Year-to-date sales per store and day (DuckDB).
WITH d AS (
    SELECT store_number, sale_date, coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS s
    FROM invoice_lines GROUP BY 1, 2
)
SELECT store_number, sale_date, CAST(round(s, 2) AS DOUBLE) AS day_sale_dollars,
    CAST(round(sum(s) OVER (PARTITION BY store_number, year(sale_date) ORDER BY sale_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sale_dollars
FROM d
