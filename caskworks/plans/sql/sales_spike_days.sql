-- Store days far above the previous 28 days (DuckDB).
WITH d AS (
    SELECT store_number, sale_date, CAST(coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0) AS DOUBLE) AS day_sale_dollars
    FROM invoice_lines GROUP BY 1, 2
),
b AS (
    SELECT *,
        count(*) OVER w AS n,
        avg(day_sale_dollars) OVER w AS baseline_mean,
        stddev_pop(day_sale_dollars) OVER w AS baseline_std
    FROM d
    WINDOW w AS (PARTITION BY store_number ORDER BY sale_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT store_number, sale_date, day_sale_dollars, baseline_mean, baseline_std
FROM b
WHERE n >= 10 AND day_sale_dollars > baseline_mean + 3 * baseline_std
