-- ABC class of every item (DuckDB).
WITH t AS (
    SELECT item_number, coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS s
    FROM invoice_lines GROUP BY item_number
),
c AS (
    SELECT *, sum(s) OVER (ORDER BY s DESC, item_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(s) OVER () AS grand
    FROM t
)
SELECT item_number, CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CASE WHEN grand <= 0 THEN 'C'
         WHEN CAST(cum - s AS DOUBLE) / CAST(grand AS DOUBLE) < 0.8 THEN 'A'
         WHEN CAST(cum - s AS DOUBLE) / CAST(grand AS DOUBLE) < 0.95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM c
