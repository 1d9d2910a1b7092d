-- Name spellings per store number (DuckDB).
WITH per_name AS (
    SELECT store_number, store_name, count(*) AS n FROM invoice_lines GROUP BY store_number, store_name
)
SELECT store_number,
    count(store_name) AS raw_variants,
    count(DISTINCT lower(trim(regexp_replace(store_name, '\s+', ' ', 'g')))) AS clean_variants,
    arg_min(store_name, (-n, store_name)) FILTER (WHERE store_name IS NOT NULL) AS top_name
FROM per_name
GROUP BY store_number
