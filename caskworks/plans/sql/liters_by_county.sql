-- Litres and gallons per county and year (DuckDB).
SELECT county_number, CAST(year(sale_date) AS INTEGER) AS sale_year,
    CAST(round(sum(TRY_CAST(volume_sold_liters AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_liters, CAST(round(sum(TRY_CAST(volume_sold_gallons AS DECIMAL(28, 6))), 2) AS DOUBLE) AS total_gallons
FROM invoice_lines
GROUP BY 1, 2
