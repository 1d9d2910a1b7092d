-- Catalog version of each item in force on 2024-12-31 (DuckDB).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY valid_from DESC) AS rn
    FROM product_catalog
    WHERE valid_from <= DATE '2024-12-31'
)
WHERE rn = 1
