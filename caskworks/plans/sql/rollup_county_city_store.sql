-- Sales subtotals by county, city and store (DuckDB).
SELECT county, city, store_number,
    CAST(grouping(county) + grouping(city) + grouping(store_number) AS INTEGER) AS level,
    CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars, count(*) AS line_count
FROM invoice_lines
GROUP BY ROLLUP (county, city, store_number)
