-- Sales per cleaned county name (DuckDB).
SELECT upper(regexp_replace(county, '^\s+|\s+$', '', 'g')) AS county_key,
    count(DISTINCT store_number) AS store_count, count(*) AS line_count, CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_sale_dollars
FROM invoice_lines
GROUP BY 1
