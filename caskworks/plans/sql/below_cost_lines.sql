-- Lines sold below cost (DuckDB).
WITH typed AS (
    SELECT
        invoice_and_item_number,
        loaded_at,
        store_number,
        store_name,
        category_name,
        item_description,
        TRY_CAST(bottle_volume_ml AS INTEGER) AS bottle_volume_ml,
        CASE WHEN regexp_matches(vendor_number, '^\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*$')
             THEN TRY_CAST(regexp_extract(vendor_number, '^\s*([+-]?)', 1) || '0'
                           || regexp_extract(vendor_number, '^\s*[+-]?(\d*)', 1) AS INTEGER)
        END AS vendor_number,
        state_bottle_cost,
        state_bottle_retail,
        sale_dollars,
        TRY_CAST(bottles_sold AS INTEGER) AS bottles_sold
    FROM invoice_lines
),
unsigned AS (
    SELECT
        invoice_and_item_number,
        loaded_at,
        store_number,
        store_name,
        category_name,
        item_description || ' ' || CAST(bottle_volume_ml AS VARCHAR) || 'ml' AS item_description,
        bottle_volume_ml,
        vendor_number,
        state_bottle_cost,
        state_bottle_retail,
        abs(sale_dollars) AS sale_dollars,
        TRY_CAST(abs(CAST(bottles_sold AS BIGINT)) AS INTEGER) AS bottles_sold
    FROM typed
),
costed AS (
    SELECT *,
        CAST(round(CAST(format('{}', state_bottle_cost * bottles_sold) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS cost_dollars
    FROM unsigned
),
enriched AS (
    SELECT invoice_and_item_number, loaded_at, store_number, 
    store_name, category_name, item_description, bottle_volume_ml, vendor_number,
        state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold, cost_dollars,
        CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS revenue_dollars
    FROM costed
)
SELECT invoice_and_item_number, timezone('UTC', loaded_at) AS loaded_at, store_number, cost_dollars, revenue_dollars
FROM enriched
WHERE revenue_dollars < 0
