-- Category group shares of county sales (DuckDB).
WITH s AS (
    SELECT l.county_number, g.category_group, coalesce(sum(TRY_CAST(l.sale_dollars AS DECIMAL(28, 6))), 0) AS s
    FROM invoice_lines l LEFT JOIN category_groups g ON g.category = l.category
    GROUP BY 1, 2
)
SELECT county_number, category_group, CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CASE WHEN sum(s) OVER (PARTITION BY county_number) <> 0
         THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY county_number) AS DOUBLE) END AS county_share
FROM s
