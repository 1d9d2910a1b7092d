-- Sales quartile of every store (DuckDB).
WITH t AS (
    SELECT store_number, coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS s
    FROM invoice_lines GROUP BY store_number
)
SELECT store_number, CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CAST(ntile(4) OVER (ORDER BY s DESC, store_number) AS INTEGER) AS quartile
FROM t
