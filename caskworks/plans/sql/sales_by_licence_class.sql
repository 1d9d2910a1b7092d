-- Yearly sales per licence class that the store held on the day of the sale (DuckDB).
WITH lines AS (
    SELECT row_number() OVER () AS id, store_number, sale_date,
        CASE WHEN isfinite(sale_dollars) THEN CAST(sale_dollars AS DECIMAL(38, 6)) END AS s
    FROM invoice_lines
),
held AS (
    SELECT l.*, c.licence_class, row_number() OVER (PARTITION BY l.id ORDER BY c.valid_from DESC, c.licence_number DESC) AS place
    FROM lines l LEFT JOIN store_licences c ON c.store_number = l.store_number
        AND l.sale_date >= c.valid_from AND (c.valid_to IS NULL OR l.sale_date <= c.valid_to)
),
yearly AS (
    SELECT upper(trim(licence_class)) AS channel, CAST(year(sale_date) AS INTEGER) AS sale_year,
        count(DISTINCT store_number) AS store_count, count(*) AS line_count, coalesce(sum(s), 0) AS s
    FROM held WHERE place = 1 GROUP BY ALL
)
SELECT channel, sale_year, store_count, line_count, CAST(round(s, 2) AS DOUBLE) AS total_sale_dollars,
    CAST(s AS DOUBLE) / nullif(CAST(sum(s) OVER (PARTITION BY sale_year) AS DOUBLE), 0) AS year_share
FROM yearly
