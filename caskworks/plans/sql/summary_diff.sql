-- Summary rows that change when repeated deliveries are dropped (DuckDB).
WITH raw AS (
    WITH typed AS (
    SELECT
        invoice_and_item_number,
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
    SELECT invoice_and_item_number, 
    store_name, category_name, item_description, bottle_volume_ml, vendor_number,
        state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold, cost_dollars,
        CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS revenue_dollars
    FROM costed
)
    SELECT store_name, item_description, vendor_number, state_bottle_cost, state_bottle_retail, category_name,
        CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS sale, CAST(sum(bottles_sold) AS BIGINT) AS bottles
    FROM enriched GROUP BY ALL
),
dedup AS (
    WITH typed AS (
    SELECT
        invoice_and_item_number,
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
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines)
),
unsigned AS (
    SELECT
        invoice_and_item_number,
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
    SELECT invoice_and_item_number, 
    store_name, category_name, item_description, bottle_volume_ml, vendor_number,
        state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold, cost_dollars,
        CAST(round(CAST(format('{}', sale_dollars - cost_dollars) AS DECIMAL(38, 20)), 2) AS DOUBLE)
            AS revenue_dollars
    FROM costed
)
    SELECT store_name, item_description, vendor_number, state_bottle_cost, state_bottle_retail, category_name,
        CAST(round(sum(TRY_CAST(sale_dollars AS DECIMAL(28, 6))), 2) AS DOUBLE) AS sale, CAST(sum(bottles_sold) AS BIGINT) AS bottles
    FROM enriched GROUP BY ALL
)
SELECT r.store_name, r.item_description, r.vendor_number, r.state_bottle_cost, r.state_bottle_retail, r.category_name,
    r.sale AS raw_sale_dollars, d.sale AS dedup_sale_dollars, r.bottles AS raw_bottles_sold, d.bottles AS dedup_bottles_sold
FROM raw r
LEFT JOIN dedup d
    ON r.store_name IS NOT DISTINCT FROM d.store_name AND r.item_description IS NOT DISTINCT FROM d.item_description
    AND r.vendor_number IS NOT DISTINCT FROM d.vendor_number AND r.state_bottle_cost IS NOT DISTINCT FROM d.state_bottle_cost
    AND r.state_bottle_retail IS NOT DISTINCT FROM d.state_bottle_retail AND r.category_name IS NOT DISTINCT FROM d.category_name
WHERE r.sale IS DISTINCT FROM d.sale OR r.bottles IS DISTINCT FROM d.bottles
