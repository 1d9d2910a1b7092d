-- Names that each store traded under, with their periods (DuckDB).
WITH named AS (
    SELECT store_number, sale_date, lower(trim(regexp_replace(store_name, '\s+', ' ', 'g'))) AS name FROM invoice_lines
),
counts AS (SELECT store_number, sale_date, name, count(*) AS n FROM named WHERE name <> '' GROUP BY ALL),
days AS (
    SELECT *, row_number() OVER (PARTITION BY store_number, sale_date ORDER BY n DESC, name) AS place FROM counts
),
runs AS (
    SELECT *, lag(name) OVER (PARTITION BY store_number ORDER BY sale_date) AS before FROM days WHERE place = 1
)
SELECT store_number, sale_date AS valid_from,
    CAST(lead(sale_date) OVER (PARTITION BY store_number ORDER BY sale_date) - 1 AS DATE) AS valid_to, name AS store_name
FROM runs WHERE before IS NULL OR before <> name
