-- Weekly sales against the same ISO week a year earlier (DuckDB).
WITH w AS (
    SELECT CAST(isoyear(sale_date) AS INTEGER) AS iso_year, CAST(week(sale_date) AS INTEGER) AS iso_week,
        CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars
    FROM invoice_lines GROUP BY 1, 2
)
SELECT w.iso_year, w.iso_week, w.total_sale_dollars, p.total_sale_dollars AS prior_year_sale_dollars,
    CASE WHEN p.total_sale_dollars <> 0 THEN w.total_sale_dollars / p.total_sale_dollars - 1 END AS yoy_change
FROM w LEFT JOIN w p ON p.iso_year = w.iso_year - 1 AND p.iso_week = w.iso_week
