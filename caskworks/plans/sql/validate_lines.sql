-- Validation verdict of every invoice line (DuckDB).
WITH checked AS (
    SELECT invoice_and_item_number, loaded_at,
        list_filter([
        CASE WHEN store_name IS NULL THEN 'store_name' END,
        CASE WHEN category_name IS NULL THEN 'category_name' END,
        CASE WHEN item_description IS NULL THEN 'item_description' END,
        CASE WHEN TRY_CAST(bottle_volume_ml AS INTEGER) IS NULL OR TRY_CAST(bottle_volume_ml AS INTEGER) <= 0 THEN 'bottle_volume_ml' END,
        CASE WHEN (CASE WHEN regexp_matches(vendor_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(vendor_number, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(vendor_number, '^\s*[+-]?(\d*)', 1) AS INTEGER) END) IS NULL THEN 'vendor_number' END,
        CASE WHEN state_bottle_cost IS NULL THEN 'state_bottle_cost' END,
        CASE WHEN state_bottle_retail IS NULL THEN 'state_bottle_retail' END,
        CASE WHEN sale_dollars IS NULL THEN 'sale_dollars' END,
        CASE WHEN TRY_CAST(bottles_sold AS INTEGER) IS NULL THEN 'bottles_sold' END
        ], lambda x: x IS NOT NULL) AS bad_columns
    FROM invoice_lines
)
SELECT invoice_and_item_number, timezone('UTC', loaded_at) AS loaded_at, len(bad_columns) = 0 AS is_valid, bad_columns
FROM checked
