-- Lines matched to the catalog version in force on their sale date (DuckDB).
WITH v AS (SELECT DISTINCT ON (item_number, valid_from) * FROM product_catalog)
SELECT l.invoice_and_item_number, timezone('UTC', l.loaded_at) AS loaded_at, v.valid_from AS catalog_valid_from,
    v.state_bottle_cost AS catalog_cost, v.state_bottle_retail AS catalog_retail,
    CASE WHEN v.valid_from IS NULL OR l.state_bottle_cost IS NULL OR l.state_bottle_retail IS NULL THEN NULL
         ELSE l.state_bottle_cost = v.state_bottle_cost AND l.state_bottle_retail = v.state_bottle_retail END AS price_matches
FROM invoice_lines l
ASOF LEFT JOIN v ON l.item_number = v.item_number AND l.sale_date >= v.valid_from
