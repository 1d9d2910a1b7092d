-- Monthly store sales with month-over-month growth (DuckDB).
WITH m AS (
    SELECT store_number, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(round(coalesce(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS total_sale_dollars
    FROM invoice_lines GROUP BY 1, 2
)
SELECT m.store_number, m.month, m.total_sale_dollars, p.total_sale_dollars AS prev_sale_dollars,
    CASE WHEN p.total_sale_dollars <> 0 THEN (m.total_sale_dollars - p.total_sale_dollars) / p.total_sale_dollars END AS growth
FROM m LEFT JOIN m p ON p.store_number = m.store_number AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
