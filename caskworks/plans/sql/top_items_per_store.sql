-- Five best-selling items per store (DuckDB).
WITH s AS (
    SELECT store_number, item_number, CAST(round(coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS total_sale_dollars
    FROM invoice_lines GROUP BY 1, 2
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY store_number ORDER BY total_sale_dollars DESC, item_number) AS INTEGER) AS item_rank
    FROM s
)
SELECT * FROM r WHERE item_rank <= 5
