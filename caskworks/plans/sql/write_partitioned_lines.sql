-- Lines per sale year and month, as written to the partitioned folder (DuckDB).
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
    count(*) AS line_count
FROM invoice_lines
GROUP BY 1, 2
