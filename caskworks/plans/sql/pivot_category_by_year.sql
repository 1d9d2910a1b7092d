-- Yearly sales per category group (DuckDB).
SELECT g.category_group,
    CAST(round(sum(TRY_CAST(l.sale_dollars AS DECIMAL(28, 6))) FILTER (WHERE year(l.sale_date) = 2021), 2) AS DOUBLE) AS sales_2021,
    CAST(round(sum(TRY_CAST(l.sale_dollars AS DECIMAL(28, 6))) FILTER (WHERE year(l.sale_date) = 2022), 2) AS DOUBLE) AS sales_2022,
    CAST(round(sum(TRY_CAST(l.sale_dollars AS DECIMAL(28, 6))) FILTER (WHERE year(l.sale_date) = 2023), 2) AS DOUBLE) AS sales_2023,
    CAST(round(sum(TRY_CAST(l.sale_dollars AS DECIMAL(28, 6))) FILTER (WHERE year(l.sale_date) = 2024), 2) AS DOUBLE) AS sales_2024
FROM invoice_lines l LEFT JOIN category_groups g ON g.category = l.category
GROUP BY g.category_group
