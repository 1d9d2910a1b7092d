-- Yearly sales and litres per inhabitant of each county (DuckDB).
WITH yearly AS (
    SELECT county_number, CAST(year(sale_date) AS INTEGER) AS sale_year,
        CAST(round(coalesce(sum(CASE WHEN isfinite(sale_dollars) THEN CAST(sale_dollars AS DECIMAL(38, 6)) END), 0), 2) AS DOUBLE) AS total_sale_dollars,
        CAST(round(coalesce(sum(CASE WHEN isfinite(volume_sold_liters) THEN CAST(volume_sold_liters AS DECIMAL(38, 6)) END), 0), 2) AS DOUBLE) AS total_liters
    FROM invoice_lines GROUP BY ALL
)
SELECT *, total_sale_dollars / nullif(population, 0) AS dollars_per_person, total_liters / nullif(population, 0) AS liters_per_person
FROM (
    SELECT *, (
        SELECT max_by(p.population, p.estimate_year) FROM county_population p
        WHERE p.county_number = y.county_number AND p.estimate_year <= y.sale_year AND p.population IS NOT NULL
    ) AS population
    FROM yearly y
)
